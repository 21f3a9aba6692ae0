"""Reusable DataFrame -> DataFrame steps; they take column names and paths, not domain names."""
