"""Classification and recovery of records from an export that mixes game feed and archive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.domain import RESULT, TIMELINE
from matchloom.functions.columns import aliased, with_columns_once
from matchloom.functions.encodings import decode_exported_utf16, decode_utf8
from matchloom.functions.json_text import (
    json_string,
    replace_lone_surrogates,
    parse_object,
)
from matchloom.operators.skew import repartition_small_input


def classify_lines_by_marker(lines: DataFrame) -> DataFrame:
    """Classify raw lines without parsing: `kind` is `archive` if the line contains a document type name.

    `line` is the text with invalid UTF-8 replaced; `line_bytes` and `is_valid` describe the original bytes.
    """
    raw_bytes = "coalesce(record_bytes, binary(''))"
    has_marker = f"contains({raw_bytes}, binary('{RESULT}')) OR contains({raw_bytes}, binary('{TIMELINE}'))"
    return lines.select(
        "source_name",
        *aliased(
            kind=f"IF({has_marker}, 'archive', 'regular')",
            line=f"make_valid_utf8(string({raw_bytes}))",
            line_bytes=f"length({raw_bytes})",
            is_valid=f"is_valid_utf8(string({raw_bytes}))",
        ),
    )


def recover_records(lines: DataFrame) -> DataFrame:
    """Parse raw lines and add `outcome`, `match_id` and, for archive records, the result and timeline text.

    The outcome is `skipped` if the line is not a JSON object, `game` if it has a `data` key, `recovered` if both
    documents decode, and `undecodable` otherwise.
    """
    text_lines = with_columns_once(
        repartition_small_input(lines, "record_id"),
        text=replace_lone_surrogates(decode_utf8("record_bytes")),
    )
    parsed = with_columns_once(
        text_lines,
        record=parse_object(
            "text", dict.fromkeys(("matchId", RESULT, TIMELINE), "variant")
        ),
        is_game="array_contains(json_object_keys(text), 'data')",
    )
    decoded = with_columns_once(
        parsed,
        result=decode_exported_utf16(json_string(f"record.{RESULT}")),
        timeline=decode_exported_utf16(json_string(f"record.{TIMELINE}")),
    )
    outcome = """CASE WHEN record IS NULL THEN 'skipped'
                      WHEN is_game THEN 'game'
                      WHEN result IS NOT NULL AND timeline IS NOT NULL THEN 'recovered'
                      ELSE 'undecodable' END"""
    return decoded.withColumn("outcome", F.expr(outcome)).select(
        *lines.columns,
        "outcome",
        *aliased(
            match_id=json_string("record.matchId"),
            result_text="IF(outcome = 'recovered', result, NULL)",
            timeline_text="IF(outcome = 'recovered', timeline, NULL)",
        ),
    )
