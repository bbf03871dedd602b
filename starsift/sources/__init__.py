"""Reading and writing review files, manifests and Parquet tables on any Hadoop file system."""
