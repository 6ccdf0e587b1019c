"""Column-level helpers: the listing parser and reusable expressions."""
