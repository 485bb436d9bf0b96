"""Sources: the stored tables, landing CSV lines and CSV files."""
