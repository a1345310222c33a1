"""Writers for Parquet folders, keyed tables and topics, all safe to retry after a failure."""
