"""Day-partitioned Parquet tables with atomic writes."""
