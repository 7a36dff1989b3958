"""DataFrame operators. They take column names from a profile and do not read or write tables."""
