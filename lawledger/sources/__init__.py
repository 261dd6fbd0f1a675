"""Storage I/O: table definitions, the warehouse, raw file folders and scratch space."""
