"""Reports on data quality, review history and the inventory."""
