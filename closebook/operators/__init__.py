"""Reusable DataFrame operators. They take column names as arguments and don't depend on any source table."""
