"""Reading the delivered files and source tables, and writing stage tables."""
