"""Data lake and warehouse loads, data quality checks and business reports on PySpark."""
