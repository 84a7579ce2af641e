"""Reusable DataFrame -> DataFrame steps shared by the table builders and queries."""
