"""I/O for catalog tables, vendor files and image hosts."""
