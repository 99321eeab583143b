"""Tests that bucketing the catalog preserves lookup results and avoids shuffling its tables."""

import re

import pytest

from matchloom.operators.backfill import new_fetch_tasks
from matchloom.operators.catalog import lookup_rosters, lookup_statuses
from matchloom.plans.index import load_sql_statements
from matchloom.sources.catalog_store import load_catalog, read_catalog, store_catalog
from matchloom.sources.inputs import read_tables
from matchloom.sources.outputs import read_output
from tests.compare import assert_matches_sql, assert_same_rows, get_final_plan

BUCKETS = 4


@pytest.fixture(scope="module")
def folder(spark, odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("catalog") / "it's stored")
    store_catalog(read_catalog(spark, odd_dir), path, BUCKETS)
    return path


def find_operators_after_bucketed_scans(plan):
    """Yield the first join or exchange operator downstream of each bucketed table scan."""
    lines = [(len(re.match(r"[ :+-]*", line)[0]), line) for line in plan.splitlines()]
    for index, (depth, line) in enumerate(lines):
        if "FileScan parquet spark_catalog" in line:
            assert "Bucketed: true" in line
            ancestors = [
                node
                for level, node in reversed(lines[:index])
                if level < depth and (depth := level) >= 0
            ]
            yield next(
                match[0]
                for node in ancestors
                if (match := re.search("Exchange|Join", node))
            )


@pytest.mark.parametrize("shuffle_partitions", ["2", "7"])
@pytest.mark.parametrize(
    "name", ["match_status_lookup", "match_rosters", "new_fetch_tasks"]
)
def test_lookups_and_known_match_filter_do_not_shuffle_catalog(
    spark, odd_dir, folder, settings, name, shuffle_partitions
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": shuffle_partitions,
        }
    )
    calls_df, listings_df = read_tables(
        spark, odd_dir, "catalog_calls", "match_listings"
    )
    catalog = load_catalog(spark, folder)
    result_df = {
        "match_status_lookup": lookup_statuses(calls_df, catalog.match_status),
        "match_rosters": lookup_rosters(
            calls_df, catalog.match_status, catalog.player_match
        ),
        "new_fetch_tasks": new_fetch_tasks(
            listings_df, catalog.players, catalog.match_status
        ),
    }[name]
    assert set(find_operators_after_bucketed_scans(get_final_plan(result_df))) == {
        "Join"
    }
    assert_matches_sql(result_df, load_sql_statements()[name], odd_dir)


def test_match_id_filter_prunes_to_one_bucket(spark, folder, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    settings({"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"})
    match_df = load_catalog(spark, folder).match_status.filter(
        "match_id = 'KR_0000000001'"
    )
    assert f"SelectedBucketsCount: 1 out of {BUCKETS}" in get_final_plan(match_df)


def test_bucketed_files_are_readable_as_plain_parquet(spark, odd_dir, folder):
    assert_same_rows(
        read_output(spark, f"{folder}/players").collect(),
        read_catalog(spark, odd_dir).players.collect(),
    )
