"""Batch jobs that build and maintain the medallion layers.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables
also take a warehouse directory, which defaults to a new one under `spark.checkpoint.dir`.
"""
