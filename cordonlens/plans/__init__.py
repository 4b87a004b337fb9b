"""Predefined queries. Each takes a SparkSession and a directory containing the raw trips and zone tables.

Most read raw trips directly in a single pass. Queries that run a job first build its inputs in a scratch directory
under `spark.checkpoint.dir`. Where possible, an accompanying `<query>.sql` file provides the plain SQL equivalent.
"""
