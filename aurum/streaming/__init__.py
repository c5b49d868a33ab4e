"""streaming of the aurum warehouse loader."""
