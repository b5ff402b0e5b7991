"""Column expressions shared by the operators (time zones, sessions, formatting)."""
