"""Structured Streaming ingest of landing CSV files into Parquet."""

__all__ = [
]
