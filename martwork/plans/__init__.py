"""Read-only reports and checks. Each function takes a SparkSession and a data directory."""
