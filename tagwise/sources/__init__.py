"""Inputs and lake tables: site dumps, Parquet entity tables and the live post feed."""
