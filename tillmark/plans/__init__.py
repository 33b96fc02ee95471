"""Jobs that build, validate, refresh and publish the warehouse and its derived outputs."""
