"""Stage operators: pure DataFrame -> DataFrame functions."""
