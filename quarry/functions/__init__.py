"""Column expressions built from Spark's native functions (they stay inside whole-stage code generation)."""
