"""Column expressions shared by the operators: JSON fields, times, versions, ids."""
