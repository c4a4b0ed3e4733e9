"""Column expressions shared by the operators (text splitting, time parsing, reports)."""
