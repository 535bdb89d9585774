"""Data sources: input tables, files stored in tables or folders, and the sheets they contain."""
