"""Parse and validate landed API responses and flat feeds before they are stored."""
