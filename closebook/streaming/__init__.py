"""Streaming versions of the batch validations and metrics, updated as files arrive."""
