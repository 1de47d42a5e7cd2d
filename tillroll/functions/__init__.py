"""Column expressions: date layouts, week labels and line measures."""
