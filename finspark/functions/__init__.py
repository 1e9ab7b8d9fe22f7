"""Column expressions: parsing, flags and finance formulas built from Spark's
native functions, so they stay inside whole-stage code generation."""
