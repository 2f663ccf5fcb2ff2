"""Column expressions for text, delimited fields, numbers and times."""
