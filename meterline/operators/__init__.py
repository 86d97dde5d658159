"""Reusable DataFrame -> DataFrame steps that take column names as arguments."""
