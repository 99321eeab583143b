"""Apache Spark pipelines for 5v5 match statistics, from download requests to published profiles."""

__version__ = "0.1.0"
