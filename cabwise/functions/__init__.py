"""Column expressions and text-parsing rules shared by the operators."""
