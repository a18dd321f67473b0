"""Column expressions and small planning helpers shared by the operators."""
