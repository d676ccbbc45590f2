"""Column expressions shared by the operators: patterns, lists, joins."""
