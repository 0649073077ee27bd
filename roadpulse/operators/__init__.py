"""Generic DataFrame transformations. Column names are passed as arguments; nothing here is traffic-specific."""
