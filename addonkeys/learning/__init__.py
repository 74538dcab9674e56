"""Spark ML models trained on features aggregated from the source tables."""
