"""Model evaluation against confirmed diagnoses."""
