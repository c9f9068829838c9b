"""Exploratory statistics of the raw zone and the processed table."""
