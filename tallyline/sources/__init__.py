"""I/O for input tables, text files, saved models, table stores and scratch space."""
