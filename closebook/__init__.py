"""Management accounting on Spark: validated ingestion, variance analysis, forecasting and lineage."""

__version__ = "0.1.0"
