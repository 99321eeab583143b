"""Tests for the catalog, using small synthetic cases with hand-computed results."""

from matchloom.jobs.catalog import export_catalog
from matchloom.operators.catalog import ROSTER_LAYOUT, reconcile, replay_calls
from matchloom.operators.documents import parse_usable_halves
from matchloom.sources.catalog_store import Catalog
from tests.builders import make_envelopes, result, table
from tests.compare import assert_same_rows


def match(number):
    return f"KR_{number:010}"


def make_catalog(spark, statuses, players, links):
    return Catalog(
        table(
            spark,
            "match_status",
            [
                {"match_id": match(n), "status": status}
                for n, status in statuses.items()
            ],
        ),
        table(spark, "players", [{"puuid": f"p{slot}"} for slot in players]),
        table(
            spark,
            "player_match",
            [
                {"match_id": match(number), "puuid": f"p{slot}"}
                for number, slot in links
            ],
        ),
    )


def make_calls_df(spark, calls):
    rows = [
        {
            "call_id": call_id,
            "call_type": call_type,
            "match_id": match(number),
            "status": status,
        }
        for call_id, (call_type, number, status) in enumerate(calls)
    ]
    return table(spark, "catalog_calls", rows[::-1])


def test_replay_applies_calls_in_order(spark):
    calls = [
        ("lookup", 5, None, "not_found"),
        ("insert", 5, "", "invalid_status"),
        ("insert", 5, "QUEUED", "inserted"),
        ("insert", 5, "other", "exists"),
        ("mark", 5, None, "updated"),
        ("mark", 5, None, "unchanged"),
        ("delete", 5, None, "deleted"),
        ("mark", 5, None, "not_found"),
        ("delete", 1, None, "referenced"),
        ("insert", 10**10, "QUEUED", "invalid_id"),
    ]
    catalog = make_catalog(spark, {1: None}, [1], [(1, 1)])
    outcomes_df = replay_calls(
        make_calls_df(spark, [call[:3] for call in calls]),
        catalog.match_status,
        catalog.player_match,
    )
    assert [row.outcome for row in outcomes_df.orderBy("call_id").collect()] == [
        call[3] for call in calls
    ]


def test_reconcile_reports_mismatches_between_catalog_and_documents(spark):
    links = [(2, slot) for slot in range(1, 8)] + [(3, slot) for slot in range(1, 11)]
    catalog = make_catalog(
        spark,
        {1: "QUEUED", 2: "DOWNLOADED", 3: "DOWNLOADED", 4: "DOWNLOADED", 5: "QUEUED"},
        [],
        links,
    )
    halves_df = parse_usable_halves(
        table(spark, "match_envelopes", make_envelopes([result()] * 5)[:-1]),
        ROSTER_LAYOUT,
    )
    mismatches_df = reconcile(
        catalog.match_status, catalog.player_match, halves_df
    ).drop("status")
    expected = [
        (0, "uncatalogued", 2, 10),
        (1, "still_queued", 2, 10),
        (2, "roster_gap", 2, 3),
    ]
    expected.append((4, "missing_documents", 1, None))
    assert_same_rows(
        mismatches_df.collect(), [(match(number), *rest) for number, *rest in expected]
    )


def test_export_writes_only_net_changes_with_target_schema_names(spark, output):
    known_slots = range(1, 10)
    catalog = make_catalog(
        spark,
        {0: "QUEUED", 1: None, 2: "QUEUED", 3: None},
        known_slots,
        [(0, slot) for slot in known_slots],
    )
    calls_df = make_calls_df(
        spark,
        [
            ("delete", 1, None),
            ("delete", 2, None),
            ("insert", 2, "QUEUED"),
            ("insert", 4, "new"),
        ],
    )
    inputs = (
        calls_df,
        table(spark, "match_envelopes", make_envelopes([result()])),
        *catalog,
    )
    changes = export_catalog(
        *inputs, output, names={"player": "account", "user_id": "member_id"}
    )
    assert changes["account", "insert"].columns == [
        "puuid",
        "member_id",
        "riot_id",
        "registered",
    ]
    assert [(change, df.collect()) for change, df in changes.items()] == [
        (("match_status", "insert"), [(match(4), "new")]),
        (("match_status", "update"), [(match(0), "DOWNLOADED")]),
        (("account", "insert"), [("p10", None, None, False)]),
        (("player_match", "insert"), [(match(0), "p10")]),
        (("match_status", "delete"), [(match(1),)]),
    ]
    all_slots = range(1, 11)
    synced_catalog = make_catalog(
        spark,
        {0: "DOWNLOADED", 2: "QUEUED", 3: None, 4: "new"},
        all_slots,
        [(0, n) for n in all_slots],
    )
    assert all(
        df.isEmpty()
        for df in export_catalog(*inputs, output, target=synced_catalog).values()
    )
