"""Reading monthly trip files and reading and writing lake tables."""
