"""Batch jobs that generate variants, rotate loot and maintain the published tables."""
