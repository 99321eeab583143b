"""Readers for the text tables in a data directory.

- `documents`: doc_id, text, lang, source, n_chars
- `labels`: doc_id, quality, toxic; covers a subset of the documents
- `benchmark`: item_id, text
- `pages`: page_id, url, html
- `conversations`: conv_id, turn, role, text
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchloom.operators.skew import repartition_small_input


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table from Parquet without transforming it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    return repartition_small_input(
        read_text_table(spark, data_dir, "documents"), "doc_id"
    )
