"""Column expressions for parsing raw text in source files and file events."""
