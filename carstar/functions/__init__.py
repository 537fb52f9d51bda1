"""Column expressions: text repair and normalization, number and date parsing, exact rounding."""
