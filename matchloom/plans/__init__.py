"""Built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that run a job allocate new directories under `spark.checkpoint.dir` and read their result from the job's
output. Most queries have a companion `.sql` file with an equivalent reference query in DuckDB SQL.
"""
