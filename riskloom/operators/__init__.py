"""Reusable DataFrame transformations. They neither read inputs nor publish outputs."""
