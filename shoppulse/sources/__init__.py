"""Log schemas and readers for the Parquet and text formats."""
