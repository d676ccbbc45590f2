"""Reading record and settings tables, saving and reloading stage tables."""
