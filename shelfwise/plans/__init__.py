"""Jobs: each takes a SparkSession and the folder holding the landed tables,
chains sources, operators and sinks, and returns a lazy DataFrame (jobs that
write return the stored rows).  ``store`` holds versioned Parquet tables."""
