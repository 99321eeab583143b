"""Test the pairing rules against a reference implementation that replays each match's log sequentially."""

import random
from itertools import accumulate, product

import pytest

from matchloom.domain import DATA_TYPES, RESULT
from matchloom.operators.arrivals import (
    pending_halves,
    replay_pairs,
    settle_halves,
    with_pairing_outcomes,
)
from matchloom.operators.documents import parse_usable_halves
from matchloom.operators.pairing import pair_matches
from tests.builders import envelope, result, table, timeline
from tests.compare import assert_same_rows

HALF_SCHEMA = "match_id string, log_offset bigint, data_type string, obtained_at int"
DOCUMENTS = ("result", "timeline")


def walk(halves, max_wait_s):
    """Replay each match in offset order and return every half with its pairing outcome and partner offset."""
    pending_by_match, outcomes = {}, {}
    for match_id, offset, data_type, obtained_at in sorted(halves):
        pending = pending_by_match.pop(match_id, None)
        if (
            pending
            and max_wait_s is not None
            and obtained_at - pending["at"] > max_wait_s
        ):
            outcomes[match_id, pending["offset"]] = ("unpaired", None)
        elif pending and pending["type"] == data_type:
            outcomes[match_id, pending["offset"]] = ("replaced", None)
        elif pending:
            outcomes[match_id, pending["offset"]] = ("paired", offset)
            outcomes[match_id, offset] = ("paired", pending["offset"])
            continue
        pending_by_match[match_id] = {
            "offset": offset,
            "type": data_type,
            "at": obtained_at,
        }
        outcomes[match_id, offset] = ("waiting", None)
    return [(*half, *outcomes[half[:2]]) for half in halves]


def test_outcomes_match_reference_for_all_short_logs_and_block_boundaries(spark):
    halves = []
    for length in range(1, 7):
        for types, gaps in product(
            product(DATA_TYPES, repeat=length), product([1, 10**6], repeat=length - 1)
        ):
            offsets = accumulate(gaps, initial=10**10)
            halves += [
                (f"{types}{gaps}", offset, data_type, 0)
                for offset, data_type in zip(offsets, types)
            ]
    assert_same_rows(
        with_pairing_outcomes(spark.createDataFrame(halves, HALF_SCHEMA)).collect(),
        walk(halves, None),
    )


@pytest.mark.parametrize("max_wait_s", [None, 10])
def test_outcomes_match_reference_for_logs_spanning_many_blocks(spark, max_wait_s):
    rng = random.Random(7)
    offsets = accumulate(rng.choice([1, 1, 1, 300]) for _ in range(3_000))
    type_switch_counts = accumulate(rng.random() < 0.9 for _ in range(3_000))
    halves = [
        ("m", offset, DATA_TYPES[n % 2], rng.randint(0, 13))
        for offset, n in zip(offsets, type_switch_counts)
    ]
    assert_same_rows(
        with_pairing_outcomes(
            spark.createDataFrame(halves, HALF_SCHEMA), max_wait_s
        ).collect(),
        walk(halves, max_wait_s),
    )


@pytest.mark.parametrize("crowd", [0, 50, 1_000])
def test_settle_halves_preserves_documents_at_any_hot_key_threshold(spark, crowd):
    rng = random.Random(11)
    match_ids = ["hot"] * 15 + [str(i) for i in range(30)]
    halves = [
        (rng.choice(match_ids), 7 * n, rng.choice(DATA_TYPES), rng.randint(0, 13))
        for n in range(500)
    ]
    document_exprs = [
        f"IF(data_type = '{data_type}', log_offset, NULL) AS {name}"
        for data_type, name in zip(DATA_TYPES, DOCUMENTS)
    ]
    outcomes_df = settle_halves(
        spark.createDataFrame(halves, HALF_SCHEMA).selectExpr("*", *document_exprs),
        10,
        crowd,
    )
    expected = [
        (
            offset,
            outcome,
            *(
                (offset, partner_offset)
                if data_type == RESULT
                else (partner_offset, offset)
            ),
        )
        for _, offset, data_type, _, outcome, partner_offset in walk(halves, 10)
        if partner_offset is None or partner_offset < offset
    ]
    assert_same_rows(
        outcomes_df.select("log_offset", "outcome", *DOCUMENTS).collect(), expected
    )


def test_replay_and_latest_pairing_differ_on_duplicates(spark):
    documents = [
        result(),
        result(),
        timeline(),
        timeline(),
        result(),
        timeline(),
        "cut off",
    ]
    envelopes_df = table(
        spark,
        "match_envelopes",
        [envelope(offset, doc) for offset, doc in enumerate(documents, 1)],
    )
    assert_same_rows(
        replay_pairs(parse_usable_halves(envelopes_df)).drop("match_id").collect(),
        [(1, 2, 3), (2, 5, 4)],
    )
    assert_same_rows(
        pending_halves(envelopes_df).select("log_offset", "missing_type").collect(),
        [(6, "POSTMATCH")],
    )
    assert_same_rows(
        pair_matches(envelopes_df).select("result_offset", "timeline_offset").collect(),
        [(5, 6)],
    )
