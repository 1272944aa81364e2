"""Column expressions shared by the reports: date-text keys, metric formulas and text helpers."""
