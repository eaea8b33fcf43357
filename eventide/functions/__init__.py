"""Column-level helpers. Each returns a Column and runs inside Spark's generated code."""
