"""Column expressions and the business rule tables they apply."""
