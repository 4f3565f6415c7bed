"""Jobs that load landed CSV files, inspect them and maintain the bronze tables."""
