"""Sources for tables, topics and replayed archives."""
