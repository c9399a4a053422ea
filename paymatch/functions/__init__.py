"""Column expressions shared by the operators: code tables, parsers, keys."""
