"""Spark ML models built on the form features."""
