"""Column expressions using Spark's built-in functions. Each helper takes column names."""
