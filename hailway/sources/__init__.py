"""Data sources and sinks: landed files, catalog tables and a relational warehouse."""
