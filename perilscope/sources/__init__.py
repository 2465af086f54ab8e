"""Reading landed tables and writing reports, files, catalog tables and database tables."""
