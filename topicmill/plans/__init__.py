"""Built-in queries. Each takes a SparkSession and the data directory, and returns a DataFrame."""
