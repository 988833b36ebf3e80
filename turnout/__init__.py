"""Predict which teachers who signed up for a school contest will go on to participate."""

__version__ = "0.1.0"
