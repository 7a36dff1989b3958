"""Reports on data quality, stored roll statistics and the possible drops of each loot list."""
