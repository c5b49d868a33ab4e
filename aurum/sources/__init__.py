"""sources of the aurum warehouse loader."""
