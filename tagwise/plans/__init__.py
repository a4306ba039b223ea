"""Jobs and stored results: result tables, the ingestion and analysis jobs, ready-made analyses."""
