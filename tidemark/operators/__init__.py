"""Reusable DataFrame operators. They take column names as arguments and contain no domain-specific logic."""
