"""Warehouse definitions: source feeds, medallion layers and the star schema."""
