"""Jobs that train models on warehouse data."""
