"""Table operators: site resolution, catalog, series, registration, ingest, weather."""
