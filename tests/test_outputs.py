"""Tests for output tables: batch replays, upserts and failed writes."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from matchloom.session import CHECKPOINT_SETTING, get_shared_dir
from matchloom.sources.keyed import BUCKETS_SETTING, KeyedTable
from matchloom.sources.outputs import OutputTable, read_output
from tests.compare import get_final_plan


@pytest.fixture
def rows(spark):
    def make_df(**values):
        values_sql = ", ".join(
            f"('{key}', {value})" for key, value in {"": 0, **values}.items()
        )
        return spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS items(key, value) WHERE key != ''"
        ).coalesce(1)

    return make_df


def content(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(
    "layout", [{}, {"file_format": "json"}, {"partition_by": ["key"]}]
)
def test_append_is_idempotent_per_batch_id(spark, rows, output, layout):
    table = OutputTable(spark, output, **layout)
    assert table.append(rows(), 0)
    assert content(read_output(spark, output)) == []
    assert table.append(rows(a=1), 5)
    assert not table.append(rows(a=2), 5)
    assert table.append(rows(a=3))
    assert table.batches() == [0, 5, 6]
    assert content(read_output(spark, output)) == [("a", 1), ("a", 3)]
    assert content(table.read_batch(5)) == [("a", 1)]


def test_replace_preserves_previous_snapshot_and_unrelated_files(spark, rows, output):
    table = OutputTable(spark, output)
    table.replace(rows(a=1))
    snapshot_df = table.read()
    unrelated_file = Path(output, "note.txt")
    unrelated_file.write_text("not part of the table")
    table.replace(rows(b=2))
    assert (content(snapshot_df), content(table.read())) == ([("a", 1)], [("b", 2)])
    assert unrelated_file.exists()


def test_failed_write_leaves_table_unchanged(spark, rows, output):
    table = OutputTable(spark, output)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(a=1))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(9).selectExpr(
                "'b' AS key", "IF(id < 8, 2, raise_error('broken row')) AS value"
            )
        )
    assert content(table.read()) == [("a", 1)]


def test_upserts_and_deletes_match_reference_dict(spark, rows, output):
    table = KeyedTable(spark, output, ["key"])
    expected = {}
    rng = random.Random(3)
    for step in range(5):
        first_key, second_key, deleted_key = rng.sample("abcde", 3)
        table.upsert(rows(**{first_key: step, second_key: step}))
        table.merge(
            rows(**{deleted_key: 0}),
            lambda target_df, deletes_df: target_df.join(
                deletes_df, "key", "left_anti"
            ),
        )
        expected.update({first_key: step, second_key: step})
        expected.pop(deleted_key, None)
        assert content(read_output(spark, output)) == sorted(expected.items())


def test_upsert_matches_null_keys_and_skips_replayed_batches(spark, rows, output):
    table = KeyedTable(spark, output, ["key"])
    for batch_id, value in ((0, 1), (1, 2), (1, 3)):
        table.upsert(
            rows(a=value).selectExpr("nullif(key, 'a') AS key", "value"), batch_id
        )
    assert content(table.read()) == [(None, 2)]


def test_upsert_rewrites_only_affected_bucket_and_read_has_no_shuffle(
    spark, rows, output
):
    table = KeyedTable(spark, output, ["key"])
    table.upsert(
        spark.range(10_000).selectExpr("concat('k', id) AS key", "-1 AS value")
    )
    table.upsert(rows(k0=6))
    assert table.read_batch(1).count() < 1_000
    assert table.read().count() == 10_000
    assert content(table.read().filter("value > 0")) == [("k0", 6)]
    assert "Exchange" not in get_final_plan(table.read())


def test_upsert_with_daily_buckets_rewrites_only_affected_day(spark, output):
    table = KeyedTable(spark, output, ["hour"], bucket_by=["hour div 24"])
    table.upsert(spark.range(40 * 24).selectExpr("id AS hour", "0 AS value"))
    table.upsert(spark.range(1).selectExpr("39L * 24 AS hour", "1 AS value"))
    assert sorted(row.hour for row in table.read_batch(1).collect()) == list(
        range(39 * 24, 40 * 24)
    )
    assert table.read().selectExpr("count(*)", "sum(value)").first() == (40 * 24, 1)


def test_bucket_count_is_fixed_at_table_creation(spark, rows, output):
    first_session = spark.newSession()
    first_session.conf.set(BUCKETS_SETTING, "0")
    with pytest.raises(ValueError, match=BUCKETS_SETTING):
        KeyedTable(first_session, output, ["key"]).upsert(rows(a=1))
    first_session.conf.set(BUCKETS_SETTING, "3")
    KeyedTable(first_session, output, ["key"]).upsert(rows(a=1, b=1, c=1, d=1, e=1))
    reopened = KeyedTable(spark, output, ["key"])
    reopened.upsert(rows(a=2, b=2, c=2, d=2))
    assert reopened.buckets == 3
    assert content(reopened.read()) == [
        ("a", 2),
        ("b", 2),
        ("c", 2),
        ("d", 2),
        ("e", 1),
    ]


def test_sync_writes_only_differences(spark, rows, output):
    table = KeyedTable(spark, output, ["key"], bucket_by=["ascii(key)"])
    assert table.sync(rows(a=1, b=2, c=3))
    assert not table.sync(rows(a=1, b=2, c=3))
    assert table.sync(rows(a=1, b=5, d=4))
    assert content(table.read_batch(1)) == [("b", 5), ("d", 4)]
    assert content(table.read()) == [("a", 1), ("b", 5), ("d", 4)]


def test_shared_dir_requires_checkpoint_setting_on_cluster():
    cluster_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
    assert (
        get_shared_dir(
            SimpleNamespace(
                conf={CHECKPOINT_SETTING: "hdfs:///x/"}, sparkContext=cluster_context
            )
        )
        == "hdfs:///x"
    )
