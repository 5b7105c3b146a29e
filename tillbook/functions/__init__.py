"""Column-level helpers: parsing, text rules and business bands."""
