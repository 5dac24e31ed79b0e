"""Column-level rules: typing, cleaning and composing values."""
