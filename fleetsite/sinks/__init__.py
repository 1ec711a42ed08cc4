"""Writers for raw snapshot directories, Parquet datasets, relational tables and versioned tables."""
