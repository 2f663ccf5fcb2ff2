"""Flower measurements: per-class reports, statistics and classification models."""
