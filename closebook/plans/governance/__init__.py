"""Data publishing, access control, catalog and lineage."""
