"""Table definitions and I/O for Parquet, HTTP and JDBC."""
