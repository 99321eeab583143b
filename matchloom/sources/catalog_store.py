"""Readers and writers for the three catalog tables, stored as files or in a database."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from matchloom.session import run_concurrently
from matchloom.sources.inputs import read_table
from matchloom.sources.keyed import BucketedTable

# Columns of each table in the service database. Unlike ours, its player table has no `server` column.
SERVICE_COLUMNS = {
    "match_status": ("match_id", "status"),
    "player": ("puuid", "user_id", "riot_id", "registered"),
    "player_match": ("match_id", "puuid"),
}

Names = Mapping[str, str]
"""Database-specific overrides for table and column names."""

Changes = dict[tuple[str, str], DataFrame]
"""Changed rows keyed by table and action, ordered so that applying them violates no key constraints."""


class Catalog(NamedTuple):
    """The three catalog tables."""

    match_status: DataFrame
    players: DataFrame
    player_match: DataFrame


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the catalog from the input tables."""
    return Catalog(*(read_table(spark, data_dir, name) for name in Catalog._fields))


def store_catalog(
    catalog: Catalog, output: str, num_buckets: int | None = None
) -> None:
    """Write a new version of all three tables under one batch ID, each bucketed by its lookup key."""
    spark = catalog.match_status.sparkSession
    tables = _get_bucketed_tables(spark, output)
    version = (
        max((batch_id for table in tables for batch_id in table.batches()), default=-1)
        + 1
    )
    run_concurrently(
        spark,
        *(
            partial(table.replace, df, version, num_buckets)
            for table, df in zip(tables, catalog)
        ),
    )


def load_catalog(spark: SparkSession, output: str) -> Catalog:
    """Load the latest version fully written by `store_catalog`, so the three tables form a consistent snapshot.

    Because of bucketing, lookups and anti-joins on `match_id` (`puuid` for players) shuffle only the requested IDs.
    """
    tables = _get_bucketed_tables(spark, output)
    complete_versions = set.intersection(*(set(table.batches()) for table in tables))
    if not complete_versions:
        raise FileNotFoundError(f"no complete catalogue has been written to {output}")
    return Catalog(*(table.read_batch(max(complete_versions)) for table in tables))


def read_catalog_jdbc(
    spark: SparkSession,
    url: str,
    name_overrides: Names | None = None,
    connections: int = 16,
    **properties: str,
) -> Catalog:
    """Read the catalog from the service's PostgreSQL database, splitting each table across connections by key hash."""
    name_overrides = name_overrides or {}

    def read_jdbc_table(table: str) -> DataFrame:
        columns = [
            name_overrides.get(column, column) for column in SERVICE_COLUMNS[table]
        ]
        predicates = [
            f"abs(mod(hashtext({columns[0]}), {connections})) = {index}"
            for index in range(connections)
        ]
        df = spark.read.jdbc(
            url,
            name_overrides.get(table, table),
            predicates=predicates,
            properties=properties,
        )
        return df.select(*columns).toDF(*SERVICE_COLUMNS[table])

    players = read_jdbc_table("player").selectExpr("*", "string(NULL) AS server")
    return Catalog(
        read_jdbc_table("match_status"), players, read_jdbc_table("player_match")
    )


def write_changes_jdbc(
    changes: Changes, url: str, connections: int = 16, **properties: str
) -> None:
    """Write the changes over JDBC in the given order, appending inserts directly to their tables.

    Spark's JDBC connector can only insert, so updates and deletes are appended to the staging tables `<table>_update`
    and `<table>_delete` for the database to apply.
    """
    for (table, action), df in changes.items():
        if not df.isEmpty():
            target = table if action == "insert" else f"{table}_{action}"
            df.write.option("numPartitions", connections).jdbc(
                url, target, "append", properties
            )


def _get_bucketed_tables(spark: SparkSession, output: str) -> list[BucketedTable]:
    bucket_keys = {
        "match_status": "match_id",
        "players": "puuid",
        "player_match": "match_id",
    }
    return [
        BucketedTable(spark, f"{output}/{name}", bucket_keys[name])
        for name in Catalog._fields
    ]
