"""Query entry points: each takes a SparkSession and the raw table directory, and returns a DataFrame.

Queries that publish a table write it under ``warehouse_dir`` (or a scratch directory if none is
given), validate it, and return the stored rows. ``sql/`` contains a plain SQL reference
implementation of each query, which the tests compare results against.
"""
