"""Lightweight statistical models of weather observations, fitted with aggregations or MLlib."""
