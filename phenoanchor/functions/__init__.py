"""Column expressions shared by the operators: date parsing, text, hashing and vectors."""
