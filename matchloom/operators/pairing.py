"""Pair each match's latest result with its latest timeline, so that a match counts once in all statistics.

The streaming feeds pair in arrival order instead; see `arrivals`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.domain import RESULT, TIMELINE
from matchloom.functions.columns import aliased
from matchloom.operators.documents import FULL_LAYOUT, Layout, parse_usable_halves
from matchloom.operators.skew import offset_block, with_running_aggregates
from matchloom.session import materialize

IS_PAIRED = "result_offset IS NOT NULL AND timeline_offset IS NOT NULL"

_RESULT_OFFSET = f"IF(data_type = '{RESULT}', log_offset, NULL)"
_TIMELINE_OFFSET = f"IF(data_type = '{TIMELINE}', log_offset, NULL)"


def get_latest_halves(documents: DataFrame) -> DataFrame:
    """Deduplicate to one row per match with its latest result and timeline; either may be null.

    Duplicates are aggregated map-side, so a match shuffles one row per input split however often it was fetched.
    """
    return documents.groupBy("match_id").agg(
        *aliased(
            result_offset=f"max({_RESULT_OFFSET})",
            timeline_offset=f"max({_TIMELINE_OFFSET})",
            result_copies=f"count({_RESULT_OFFSET})",
            timeline_copies=f"count({_TIMELINE_OFFSET})",
            result=f"max_by(result, {_RESULT_OFFSET})",
            timeline=f"max_by(timeline, {_TIMELINE_OFFSET})",
        )
    )


def pair_matches(envelopes: DataFrame, layout: Layout = FULL_LAYOUT) -> DataFrame:
    """Return the latest usable `result` and `timeline` for each match that has both."""
    return get_latest_halves(parse_usable_halves(envelopes, layout)).filter(IS_PAIRED)


def filter_decided_matches(pairs: DataFrame) -> DataFrame:
    """Keep only matches won by one of the two teams."""
    return pairs.filter("result.winningTeam IN (100, 200)")


def compute_duplicate_download_cost(documents: DataFrame) -> DataFrame:
    """Summarize duplicate fetches per user: their count, their total size, and how many had a changed payload.

    Payloads are compared by their SHA-256, so only the digest is shuffled.
    """
    fetches = documents.selectExpr(
        "match_id",
        "data_type",
        "log_offset",
        "user_id",
        "unhex(sha2(payload, 256)) AS digest",
        "octet_length(payload) AS payload_bytes",
    )
    fetch_history = with_running_aggregates(
        materialize(fetches),
        ["match_id", "data_type"],
        ["log_offset"],
        offset_block("log_offset"),
        inclusive=False,
        original=(F.min, "struct(log_offset, user_id)"),
        previous=(F.max, "struct(log_offset, digest)"),
    )
    return fetch_history.groupBy("user_id").agg(
        *aliased(
            envelopes="count(*)",
            repeats="count(original)",
            shared_repeats="count_if(original.user_id != user_id)",
            changed_repeats="count_if(previous.digest != digest)",
            repeat_bytes="sum(IF(original IS NULL, 0, payload_bytes))",
        )
    )
