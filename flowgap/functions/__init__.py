"""Column expressions: experiment labels, traffic load, ratios and unit conversions."""
