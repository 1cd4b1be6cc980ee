"""Column expressions: Java-style splitting and strict parsing of text fields."""
