"""Readers for the input tables and storage for job output tables."""
