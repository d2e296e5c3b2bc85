"""Column expressions shared by the operators. All are native and ignore the session time zone."""
