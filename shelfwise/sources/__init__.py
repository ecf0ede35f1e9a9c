"""Reading lending tables and CSV extracts; writing result tables."""
