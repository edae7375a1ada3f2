"""Reports on the refined and curated layers.

Each report has a DataFrame transformation that can run on stored tables, followed by a job that
takes `(spark, data_dir)` and first computes those tables from a data directory.
"""
