"""I/O for source tables, data lake directories, file formats, catalog tables and databases."""
