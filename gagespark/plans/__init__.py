"""Named queries. Each takes a SparkSession and the directory of the plant's tables, and returns a DataFrame.

Queries that also write tables take an optional `output` directory, which defaults to a new
subdirectory of `spark.checkpoint.dir`.
"""
