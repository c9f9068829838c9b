"""Experiment tracking reports."""
