"""Column expressions shared by the reports: line validation, speeds, packed keys."""
