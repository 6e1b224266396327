"""Table sources and sinks: data folders, the warehouse, scratch storage and databases."""
