"""Column expressions shared by several analyses."""
