"""Sources and sinks: Parquet directories, the table store, text files and databases."""
