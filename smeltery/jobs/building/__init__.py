"""Jobs that build the silver tables, the gold views and the warehouse as a whole."""
