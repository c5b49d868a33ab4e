"""functions of the aurum warehouse loader."""
