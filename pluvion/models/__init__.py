"""Scoring and persistence for fitted models."""
