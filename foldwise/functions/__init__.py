"""Column expressions. All use built-in Spark functions, except the parser for very wide CSV lines."""
