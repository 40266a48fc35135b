"""Sources and sinks: the JSON landing folder and the Parquet layer tables."""
