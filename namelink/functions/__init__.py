"""Column expressions and vectorised kernels used by the operators."""
