"""Column expressions: feature formulas, text parsing and JSON field access."""
