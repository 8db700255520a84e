"""Column expressions shared by the operators, and helpers for registering SQL functions."""
