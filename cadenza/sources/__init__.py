"""Reading and writing the catalog, its lookups and the landed service payloads."""
