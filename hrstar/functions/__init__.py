"""Column expressions shared by the operators (text, clocks, rounding)."""
