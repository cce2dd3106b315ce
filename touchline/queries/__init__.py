"""Ready-to-run queries, each taking a SparkSession and a directory of input tables.

Queries that write data create a new lake under `spark.checkpoint.dir` and return the rows read
back from it. To persist the tables in your own lake, call the underlying job directly.
"""
