"""Column expressions shared by the operators: event time, field parsing and visitor counting."""
