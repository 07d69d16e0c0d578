"""Landing and storage: raw table schemas, CSV loaders, the layered Parquet store."""
