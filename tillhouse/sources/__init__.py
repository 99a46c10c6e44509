"""Ingestion sources for raw orders: stored tables and CSV files."""
