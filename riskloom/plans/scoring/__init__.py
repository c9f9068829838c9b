"""Scoring requests and tables with saved models."""
