"""Column-level rules shared by the operators: parsing, cleaning and skew-safe ranking."""
