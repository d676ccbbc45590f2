"""Operators that clean, check and tokenize text for training data."""
