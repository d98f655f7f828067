"""Data sources and sinks: folders, the catalog, JDBC and text files."""
