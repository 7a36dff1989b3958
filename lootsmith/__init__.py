"""Randomly rolled item variants and daily loot rotation for game databases, on Spark."""

__version__ = "0.1.0"
