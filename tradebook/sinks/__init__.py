"""Writers for the layers: Parquet datasets, per-file partitions, database tables and the catalog."""
