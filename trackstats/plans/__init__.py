"""End-to-end jobs. Each job function takes ``(spark, root)``, where ``root``
is the folder holding the project's tables as Parquet, and returns a DataFrame."""
