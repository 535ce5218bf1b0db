"""Jobs built from the operators: ingest, stored tables and the whole run."""
