"""Spark-native medallion lake for paged JSON record feeds.

Bronze lands the raw page responses of a paged API, silver refines the
records into a location-partitioned Parquet table, and gold publishes
count tables. Every stage is a DataFrame operator: the caller owns the
SparkSession, and paths and column names are parameters.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
