"""Clinical risk models on Spark, from file ingestion to scoring and monitoring."""

__version__ = "0.1.0"
