"""Tests for calls to Spark's Kafka and JDBC connectors. The calls are mocked, so no broker or database is used."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from matchloom.operators.catalog import compute_net_changes
from matchloom.sources.catalog_store import (
    read_catalog,
    read_catalog_jdbc,
    write_changes_jdbc,
)
from matchloom.sources.topics import MESSAGE_SCHEMA, read_topic, send_to_kafka

# Placeholder connection URLs.
BROKERS = "kafka://one.invalid:9092,two.invalid:9092"
DATABASE = "jdbc:postgresql://catalog.invalid/matches"


def test_kafka_read_starts_from_earliest_offset(spark):
    with (
        patch.object(
            DataFrameReader,
            "options",
            autospec=True,
            side_effect=DataFrameReader.options,
        ) as mock_options,
        patch.object(
            DataFrameReader,
            "load",
            return_value=spark.createDataFrame([], MESSAGE_SCHEMA),
        ),
    ):
        assert read_topic(spark, BROKERS, "match-data").columns[:4] == [
            "log_offset",
            "logged_at",
            "key",
            "value",
        ]
    assert mock_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "match-data",
        "startingOffsets": "earliest",
    }


def test_send_to_kafka_requires_kafka_location(spark):
    messages_df = spark.sql("SELECT 't' AS topic, X'01' AS key, X'02' AS value")
    with patch.object(DataFrameWriter, "save") as mock_save:
        send_to_kafka(messages_df, BROKERS)
        with pytest.raises(ValueError, match="not a Kafka location"):
            send_to_kafka(messages_df, "some/folder")
    mock_save.assert_called_once_with()


def test_jdbc_read_is_partitioned_and_maps_database_names(spark, odd_dir):
    expected = read_catalog(spark, odd_dir)
    players_df = expected.players.drop("server").withColumnRenamed(
        "user_id", "member_id"
    )
    db_tables = {
        "match_status": expected.match_status,
        "player": players_df,
        "player_match": expected.player_match,
    }
    with patch.object(
        DataFrameReader,
        "jdbc",
        side_effect=lambda url, table, **options: db_tables[table],
    ) as mock_jdbc:
        actual = read_catalog_jdbc(
            spark, DATABASE, {"user_id": "member_id"}, connections=4
        )
    assert sorted(call.args[1] for call in mock_jdbc.call_args_list) == [
        "match_status",
        "player",
        "player_match",
    ]
    assert all(
        len(set(call.kwargs["predicates"])) == 4 for call in mock_jdbc.call_args_list
    )
    assert [df.dtypes for df in actual] == [df.dtypes for df in expected]


def test_jdbc_write_appends_only_changes_in_foreign_key_order(
    spark, odd_dir, empty_dir
):
    empty = read_catalog(spark, empty_dir)
    full = read_catalog(spark, odd_dir)
    with patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        for current, desired in ((empty, full), (full, full), (full, empty)):
            write_changes_jdbc(compute_net_changes(current, desired), DATABASE)
    writes = [call.args[1:3] for call in mock_jdbc.call_args_list]
    assert writes == [
        (name, "append")
        for name in ("match_status", "player", "player_match", "match_status_delete")
    ]
