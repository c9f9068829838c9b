"""Monitoring of the scoring service's traffic, counters and logs."""
