"""End-to-end jobs.  Each job takes a SparkSession and the folder holding the
raw Parquet extracts, and returns a DataFrame."""
