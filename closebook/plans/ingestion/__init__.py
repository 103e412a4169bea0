"""Validate source flows, store them as bronze runs, and load them into raw and typed staging tables."""
