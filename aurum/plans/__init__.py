"""plans of the aurum warehouse loader."""
