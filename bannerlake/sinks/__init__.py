"""Data sinks: the Spark catalog, a relational database and date-partitioned Parquet."""
