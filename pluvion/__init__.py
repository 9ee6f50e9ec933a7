"""Data cleaning, feature engineering, rain models and forecast verification for weather station networks on Spark."""

__version__ = "0.1.0"
