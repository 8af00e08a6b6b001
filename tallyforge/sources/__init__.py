"""Schema definitions, and readers and writers for tables, files, topics and images."""
