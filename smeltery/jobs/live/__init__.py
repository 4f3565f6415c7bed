"""Jobs that incrementally update a stored table from one or more bronze streams."""
