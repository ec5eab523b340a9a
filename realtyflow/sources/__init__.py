"""Table loading, CSV readers and writers, and the landing feeds."""

from realtyflow.sources.csv_io import read_csv, readback_counts, write_csv
from realtyflow.sources.tables import landing_table

__all__ = ["landing_table", "read_csv", "readback_counts", "write_csv"]
