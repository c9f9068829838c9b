"""Ingestion of landed files into the raw zone and the processed table."""
