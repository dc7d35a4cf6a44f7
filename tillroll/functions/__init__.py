"""Column expressions: typed parsing of export text, ratios, rounding and labels."""
