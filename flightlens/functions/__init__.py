"""Column expressions. Each takes and returns columns and stays within whole-stage codegen."""
