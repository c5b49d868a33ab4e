"""operators of the aurum warehouse loader."""
