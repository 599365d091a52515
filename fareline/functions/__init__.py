"""Column expressions. All use native Spark functions, so they stay within whole-stage code generation."""
