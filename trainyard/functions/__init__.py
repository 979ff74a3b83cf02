"""Column expressions. Each function takes columns or column names and returns a column."""
