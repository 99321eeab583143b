"""Incremental updates of users' monthly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased, union_all
from matchloom.operators.accounts import get_registered_accounts
from matchloom.operators.documents import parse_usable_halves
from matchloom.operators.match_stats import game_month
from matchloom.operators.pairing import get_latest_halves
from matchloom.operators.profiles import RECORD_LAYOUT, RECORD_SUMS
from matchloom.operators.skew import lookup
from matchloom.sources.keyed import KeyedTable

USER_MONTH = ["user_id", "month"]


def monthly_totals(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of users' monthly totals, bucketed by month so updates skip most other months' files."""
    return KeyedTable(spark, path, USER_MONTH, bucket_by=["month"])


def refresh_monthly_stats(
    envelopes: DataFrame, players: DataFrame, output: str
) -> None:
    """Merge new, late or corrected envelopes into `stats`, matching a full rebuild from all envelopes applied so far.

    For each match, `ledger` tracks which halves have arrived and the latest result's per-user contributions (`credits`).
    An update retracts the old credits and adds the new ones, so old documents are never reread and reapplying an
    envelope is idempotent.
    """
    spark = envelopes.sparkSession
    ledger = KeyedTable(spark, f"{output}/ledger", ["match_id"])
    stats = monthly_totals(spark, f"{output}/stats")
    revision = max(ledger.batches(), default=-1) + 1

    def merge_entries(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
        entries = updates.withColumn("revision", F.lit(revision))
        aggregations = aliased(
            result_offset="max(result_offset)",
            has_timeline="any(has_timeline)",
            credits="max_by(credits, result_offset)",
            taken_back=f"max(IF(revision < {revision} AND has_timeline, credits, NULL))",
            revision="max(revision)",
        )
        return (
            (entries if existing is None else union_all(existing, entries))
            .groupBy("match_id")
            .agg(*aggregations)
        )

    ledger.merge(_ledger_entries(envelopes, players), merge_entries, revision)
    # Apply pending ledger batches in order. This also recovers a run that failed between the ledger and stats writes.
    for batch in range(max(stats.batches(), default=-1) + 1, revision + 1):
        updated = ledger.read_batch(batch).filter(
            f"revision = {batch} AND has_timeline"
        )
        add_to_totals(
            stats,
            _credit_deltas(updated, "credits", 1).union(
                _credit_deltas(updated, "taken_back", -1)
            ),
            batch,
        )


def add_to_totals(
    totals: KeyedTable, deltas: DataFrame, batch: int, **derived: str
) -> None:
    """Apply numeric deltas to a keyed table of totals, once per batch. Keys whose `matches` drops to 0 are deleted.

    `derived` columns are computed from the updated totals and stored with them.
    """
    value_columns = [name for name in deltas.columns if name not in totals.keys]

    def sum_by_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*totals.keys).agg(
            *aliased(**{name: f"sum({name})" for name in value_columns})
        )

    def merge_totals(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
        sums = updates if existing is None else sum_by_key(union_all(existing, updates))
        return sums.filter("matches != 0").select("*", *aliased(**derived))

    totals.merge(
        sum_by_key(deltas).filter(
            " OR ".join(f"{name} != 0" for name in value_columns)
        ),
        merge_totals,
        batch,
    )


def _ledger_entries(envelopes: DataFrame, players: DataFrame) -> DataFrame:
    group_keys = ["match_id", "result_offset", "has_timeline"]
    participants = get_latest_halves(
        parse_usable_halves(envelopes, RECORD_LAYOUT)
    ).select(
        "match_id",
        "result_offset",
        *aliased(
            has_timeline="timeline_offset IS NOT NULL",
            month=game_month(),
            winning_team="result.winningTeam",
        ),
        F.inline_outer("result.participants"),
    )
    credit_expr = "IF(user_id IS NULL, NULL, struct(user_id, month, teamId <=> winning_team AS won, kills, deaths, assists))"
    with_users = lookup(participants, get_registered_accounts(players), "puuid")
    return with_users.groupBy(*group_keys).agg(
        *aliased(credits=f"collect_list({credit_expr})")
    )


def _credit_deltas(entries: DataFrame, credits_column: str, sign: int) -> DataFrame:
    """Explode an array of credits into deltas for the statistics. A negative `sign` retracts the credits."""
    rows = entries.select(F.inline(credits_column))
    return rows.select(
        *USER_MONTH,
        *aliased(**{name: f"{sign}L * {expr}" for name, expr in RECORD_SUMS.items()}),
    )
