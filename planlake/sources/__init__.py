"""Sources: stored tables, catalog listings and the landing folder."""
