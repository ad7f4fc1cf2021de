"""Column expressions shared by the operators: all built-in Spark functions, so
they stay inside whole-stage code generation."""
