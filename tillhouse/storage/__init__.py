"""Storage for published Parquet tables and intermediate scratch tables."""
