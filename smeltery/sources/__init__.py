"""Data sources: landed CSV files, the CSV archive, and bronze tables."""
