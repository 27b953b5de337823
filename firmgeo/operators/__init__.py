"""DataFrame operators of the registry: ingest, imputation, geocoding, search, reports."""
