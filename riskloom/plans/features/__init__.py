"""Feature scaling, encoding and train/test splitting."""
