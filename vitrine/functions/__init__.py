"""Column expressions shared by the operators: money, text, time, ranking and SQL fragments."""
