"""Column expressions shared by the operators: vector arithmetic, parsing, hashing."""
