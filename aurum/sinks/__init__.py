"""sinks of the aurum warehouse loader."""
