"""Predefined queries. Each takes a SparkSession and a directory of input tables.

Queries that run a job use a scratch directory under ``spark.checkpoint.dir``, which exists for the
lifetime of the application. To keep the output, call the job directly with your own directory.
"""
