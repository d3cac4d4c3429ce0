"""Column expressions shared by the operators: text rendering, parsing, hashing, money."""
