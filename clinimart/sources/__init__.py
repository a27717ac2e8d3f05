"""Table sources: the Spark catalog, relational databases, Parquet folders and file deliveries."""
