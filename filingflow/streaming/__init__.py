"""Incremental, restartable runs of the bronze and silver tables (Structured Streaming)."""
