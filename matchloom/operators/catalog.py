"""Match catalog operations: process service calls in bulk and sync the catalog with the downloaded matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import first_failed_rule, aliased, union_all
from matchloom.functions.identifiers import is_match_id
from matchloom.operators.documents import Layout
from matchloom.operators.pairing import IS_PAIRED, get_latest_halves
from matchloom.operators.skew import (
    filter_by_keys,
    lookup,
    offset_block,
    with_running_aggregates,
)
from matchloom.session import materialize
from matchloom.sources.catalog_store import SERVICE_COLUMNS, Catalog, Changes

CALL_TYPES = ("lookup", "players", "insert", "mark", "delete")
MUTATING_CALLS = ("insert", "mark", "delete")
APPLIED_OUTCOMES = ("inserted", "updated", "deleted")
ROSTER_LAYOUT = Layout.of(participant="puuid")

# Sentinel call id that orders existing rows before every call in a replay.
_MIN_CALL_ID = f"{-(2**63)}L"


def lookup_statuses(calls: DataFrame, match_status: DataFrame) -> DataFrame:
    """Return the match status for each `lookup` call from the current catalog."""
    statuses = match_status.filter(is_match_id("match_id")).withColumn(
        "known", F.lit(True)
    )
    call_results = lookup(
        calls.filter("call_type = 'lookup'").select("call_id", "match_id"),
        statuses,
        "match_id",
    )
    return call_results.select("call_id", "match_id", _read_outcome(), "status")


def lookup_rosters(
    calls: DataFrame, match_status: DataFrame, player_match: DataFrame
) -> DataFrame:
    """Return the match's sorted accounts for each `players` call. Only the requested rosters are aggregated."""
    roster_calls = calls.filter("call_type = 'players'").select("call_id", "match_id")
    requested_ids = (
        roster_calls.filter(is_match_id("match_id")).select("match_id").distinct()
    )
    catalog_tables = (match_status.withColumn("known", F.lit(True)), player_match)
    rosters = (
        union_all(*(filter_by_keys(table, requested_ids) for table in catalog_tables))
        .withMetadata("match_id", {})
        .groupBy("match_id")
        .agg(*aliased(known="any(known)", puuids="sort_array(collect_list(puuid))"))
        .filter("known")
    )
    return lookup(roster_calls, rosters, "match_id").select(
        "call_id", "match_id", _read_outcome(), "puuids"
    )


def _read_outcome() -> Column:
    return F.coalesce(
        first_failed_rule(invalid_id=is_match_id("match_id"), not_found="known"),
        F.lit("ok"),
    ).alias("outcome")


def replay_calls(
    calls: DataFrame, match_status: DataFrame, player_match: DataFrame
) -> DataFrame:
    """Compute each call's `outcome` and `status_after` as if the calls ran sequentially in `call_id` order.

    Deletes split a match's calls into generations (`life`), unless it has linked players and cannot be deleted. Within
    a generation, the first valid insert creates the row, and only the first subsequent mark can change it. The state
    before each call therefore comes from running aggregates, which need no loop and spread a skewed match across tasks.
    """
    calls = calls.filter(F.col("call_type").isin(*CALL_TYPES)).select(
        "match_id", "call_id", "call_type", "status"
    )
    valid_calls = calls.filter(is_match_id("match_id"))
    existing_rows = union_all(
        match_status.selectExpr("match_id", "'stored' AS call_type", "status"),
        player_match.selectExpr("match_id", "'linked' AS call_type"),
    )
    initial_state = filter_by_keys(
        existing_rows, valid_calls.select("match_id").distinct()
    ).distinct()
    history = valid_calls.unionByName(
        initial_state.withColumn("call_id", F.expr(_MIN_CALL_ID))
    )

    window_options = {
        "order": ["call_id"],
        "block": offset_block("call_id"),
        "inclusive": False,
    }
    calls_with_generation = with_running_aggregates(
        history,
        ["match_id"],
        deletes=(F.sum, "bigint(call_type = 'delete')"),
        linked=(F.max, "call_type = 'linked'"),
        **window_options,
    ).withColumn("life", F.expr("IF(linked, 0, coalesce(deletes, 0))"))
    creates_row = "call_type = 'stored' OR (call_type = 'insert' AND status != '')"
    calls_with_state = with_running_aggregates(
        materialize(calls_with_generation),
        ["match_id", "life"],
        created=(F.min, f"IF({creates_row}, struct(call_id, status), NULL)"),
        last_mark=(F.max, "IF(call_type = 'mark', call_id, NULL)"),
        **window_options,
    )

    status_before_sql = "IF(created.status = 'QUEUED' AND last_mark > created.call_id, 'DOWNLOADED', created.status)"
    outcome_sql = f"""CASE
        WHEN call_type = 'insert' AND coalesce(status, '') = '' THEN 'invalid_status'
        WHEN call_type = 'insert' THEN IF(created IS NULL, 'inserted', 'exists')
        WHEN created IS NULL THEN 'not_found'
        WHEN call_type = 'mark' THEN IF({status_before_sql} = 'QUEUED', 'updated', 'unchanged')
        WHEN call_type = 'delete' THEN IF(linked, 'referenced', 'deleted')
        ELSE 'ok' END"""
    status_after_sql = f"""CASE outcome
        WHEN 'inserted' THEN status WHEN 'updated' THEN 'DOWNLOADED' WHEN 'deleted' THEN NULL
        ELSE {status_before_sql} END"""
    call_results = (
        calls_with_state.filter(F.col("call_type").isin(*CALL_TYPES))
        .withColumn("outcome", F.expr(outcome_sql))
        .selectExpr(
            "call_id",
            "call_type",
            "match_id",
            "outcome",
            f"{status_after_sql} AS status_after",
        )
    )
    invalid_calls = (
        calls.filter(~is_match_id("match_id"))
        .drop("status")
        .withColumn("outcome", F.lit("invalid_id"))
    )
    return call_results.unionByName(invalid_calls, allowMissingColumns=True)


def apply_calls(match_status: DataFrame, call_results: DataFrame) -> DataFrame:
    """Apply the results of `replay_calls` to `match_status`, adding the `last_call_id` that changed each match."""
    latest_changes = (
        call_results.filter(F.col("outcome").isin(*APPLIED_OUTCOMES))
        .groupBy("match_id")
        .agg(*aliased(change="max(struct(call_id, outcome, status_after))"))
    )
    return (
        match_status.join(latest_changes, "match_id", "full")
        .filter("NOT change.outcome <=> 'deleted'")
        .selectExpr(
            "match_id",
            "coalesce(change.status_after, status) AS status",
            "change.call_id AS last_call_id",
        )
    )


def extract_rosters(pairs: DataFrame) -> DataFrame:
    """Return one row per participant of each paired match, skipping invalid match ids, which the catalog rejects."""
    return pairs.filter(is_match_id("match_id")).selectExpr(
        "match_id", "explode(result.participants.puuid) AS puuid"
    )


def upsert_rosters(catalog: Catalog, rosters: DataFrame) -> Catalog:
    """Upsert rosters: mark new or queued matches DOWNLOADED, and add and link their players. Nothing is deleted."""
    existing_matches = catalog.match_status.selectExpr(
        "match_id", "status", "true AS stored"
    )
    match_status = existing_matches.join(
        rosters.selectExpr("match_id", "true AS downloaded").distinct(),
        "match_id",
        "full",
    )
    status_sql = (
        "IF(downloaded AND (stored IS NULL OR status = 'QUEUED'), 'DOWNLOADED', status)"
    )
    new_players = (
        rosters.select("puuid").distinct().join(catalog.players, "puuid", "left_anti")
    )
    return Catalog(
        match_status.selectExpr("match_id", f"{status_sql} AS status"),
        catalog.players.unionByName(
            new_players.withColumn("registered", F.lit(False)), allowMissingColumns=True
        ),
        catalog.player_match.unionByName(rosters).distinct(),
    )


def find_integrity_violations(catalog: Catalog) -> DataFrame:
    """Find duplicate keys and orphaned foreign keys in a catalog, returning each `fault` and the affected `key`."""

    def union_keys_and_references(
        parent_table: DataFrame, key_column: str, entity_name: str
    ) -> DataFrame:
        primary_keys = parent_table.selectExpr(f"{key_column} AS key", "1 AS copies")
        foreign_keys = catalog.player_match.selectExpr(
            f"{key_column} AS key", "0 AS copies"
        )
        return primary_keys.unionByName(foreign_keys).withColumn(
            "subject", F.lit(entity_name)
        )

    key_dfs = [
        union_keys_and_references(catalog.match_status, "match_id", "match"),
        union_keys_and_references(catalog.players, "puuid", "player"),
        catalog.player_match.selectExpr(
            "to_json(array(match_id, puuid)) AS key", "1 AS copies", "'link' AS subject"
        ),
    ]
    return (
        union_all(*key_dfs)
        .groupBy("subject", "key")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies != 1")
        .selectExpr(
            "concat(IF(copies = 0, 'missing_', 'repeated_'), subject) AS fault", "key"
        )
    )


def summarize_catalog_changes(before: Catalog, after: Catalog) -> DataFrame:
    """For each match in `after`, report its change type and how many of its links and linked accounts are new."""
    old_links = before.player_match.withColumn("old_link", F.lit(True))
    old_players = before.players.selectExpr("puuid", "true AS old_player")
    links = lookup(
        after.player_match.join(old_links, ["match_id", "puuid"], "left"),
        old_players,
        "puuid",
    )
    link_counts = links.groupBy("match_id").agg(
        *aliased(
            links="count(*)",
            new_links="count_if(old_link IS NULL)",
            new_players="count_if(old_player IS NULL)",
        )
    )
    outcome_sql = "CASE WHEN old IS NULL THEN 'inserted' WHEN old.status <=> status THEN 'unchanged' ELSE 'updated' END"
    return (
        after.match_status.join(
            before.match_status.selectExpr("match_id", "struct(status) AS old"),
            "match_id",
            "left",
        )
        .selectExpr("match_id", "status", f"{outcome_sql} AS outcome")
        .join(link_counts, "match_id", "left")
        .fillna(0)
    )


def compute_net_changes(current: Catalog, target: Catalog) -> Changes:
    """Compute the changes from `current` to `target` in the service's schema. Players and links are insert-only."""
    old_statuses = current.match_status.withColumnRenamed("status", "old_status")
    changes = {
        ("match_status", "insert"): target.match_status.join(
            old_statuses, "match_id", "left_anti"
        ),
        ("match_status", "update"): target.match_status.join(
            old_statuses, "match_id"
        ).filter("NOT status <=> old_status"),
        ("player", "insert"): target.players.join(
            current.players, "puuid", "left_anti"
        ),
        ("player_match", "insert"): target.player_match.join(
            current.player_match, ["match_id", "puuid"], "left_anti"
        ),
    }
    deleted_ids = old_statuses.join(
        target.match_status, "match_id", "left_anti"
    ).select("match_id")
    projected_changes = {
        (table, action): df.select(*SERVICE_COLUMNS[table])
        for (table, action), df in changes.items()
    }
    return projected_changes | {("match_status", "delete"): deleted_ids}


def reconcile(
    match_status: DataFrame, player_match: DataFrame, halves: DataFrame
) -> DataFrame:
    """Return the matches where the catalog and the downloaded documents disagree, each with its first `finding`."""
    downloaded_matches = materialize(
        get_latest_halves(halves).selectExpr(
            "match_id",
            f"IF({IS_PAIRED}, 2, 1) AS halves",
            f"IF({IS_PAIRED}, result.participants.puuid, NULL) AS puuids",
        )
    )
    missing_link_counts = (
        downloaded_matches.selectExpr("match_id", "explode(puuids) AS puuid")
        .join(player_match, ["match_id", "puuid"], "left_anti")
        .groupBy("match_id")
        .agg(*aliased(unlinked="int(count(*))"))
    )
    finding_sql = """CASE WHEN halves = 2 AND catalogued IS NULL THEN 'uncatalogued'
                      WHEN NOT halves <=> 2 THEN IF(status = 'DOWNLOADED', 'missing_documents', NULL)
                      WHEN status = 'QUEUED' THEN 'still_queued'
                      WHEN unlinked > 0 THEN 'roster_gap' END"""
    return (
        match_status.withColumn("catalogued", F.lit(True))
        .join(
            downloaded_matches.join(missing_link_counts, "match_id", "left"),
            "match_id",
            "full",
        )
        .selectExpr(
            "match_id",
            f"{finding_sql} AS finding",
            "status",
            "coalesce(halves, 0) AS halves",
            "IF(halves = 2, coalesce(unlinked, 0), NULL) AS missing_links",
        )
        .filter("finding IS NOT NULL")
    )
