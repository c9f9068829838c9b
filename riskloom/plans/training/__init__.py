"""Training, tuning and publishing models."""
