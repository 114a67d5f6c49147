"""Reading and writing tables: the raw history, marts and landed polls."""
