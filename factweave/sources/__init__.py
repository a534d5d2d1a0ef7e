"""Sources and sinks: Parquet datasets, the versioned store, JSON documents and SQL databases."""
