"""Column expressions shared by the operators: key normalisation and ordering helpers."""
