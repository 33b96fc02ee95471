"""Column expressions for parsing, text cleaning, discount banding and computing the standard measures."""
