"""Table schemas, readers, and storage for job outputs and intermediate data."""
