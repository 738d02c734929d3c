"""Ingest data from text exports and databases, and export results to the warehouse."""
