"""The measure layer, report page datasets and access control."""
