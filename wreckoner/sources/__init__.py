"""I/O for Parquet and CSV tables, raw extracts, versioned tables and temporary storage."""
