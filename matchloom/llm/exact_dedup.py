"""Exact deduplication by progressive refinement, using only Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased
from matchloom.llm.expressions import sanitized_text
from matchloom.operators.skew import filter_by_keys, lookup
from matchloom.session import stage


def collapse_spaces(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. Single spaces are skipped, which saves most of the work."""
    return F.regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = 128,
    digest_col: str | None = None,
) -> DataFrame:
    """Return one row per input row: its id, `keep_id` (the smallest id with the same text), `group_size` and `kept`.

    Texts are duplicates if they are identical after `collapse_spaces`. Candidates are narrowed first by length, then by
    a hash of their first `prefix_chars` characters. Only documents that still collide are reread and compared by the
    SHA-256 of their full text. Groups are counted with map-side aggregation and never collected. If `digest_col` is
    set, every row also gets its SHA-256 in that column, for comparison with other corpora.

    Null text is treated as empty, and empty texts are duplicates of each other. Rows with a null id are excluded from
    comparison and always kept. Rows that share an id are each compared by their own text, and all count towards
    `group_size`. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), sanitized_text(text_col).alias("text")
    )
    normalized = collapse_spaces(F.col("text"))
    fingerprint_cols = aliased(
        length="octet_length(normal)",
        prefix=f"xxhash64(left(normal, {prefix_chars}))",
        digest="unhex(sha2(normal, 256))" if digest_col else "binary(NULL)",
    )
    fingerprints = stage(
        texts.select("id", normalized.alias("normal")).select("id", *fingerprint_cols)
    )

    candidates = fingerprints.filter("id IS NOT NULL")
    for keys in (["length"], ["length", "prefix"]):
        duplicate_keys = candidates.groupBy(*keys).count().filter("count > 1")
        candidates = lookup(candidates, duplicate_keys, keys, "left_semi")
    candidate_ids = stage(candidates.select("id"))

    hashed = stage(
        filter_by_keys(texts, candidate_ids).select(
            "id", F.unhex(F.sha2(normalized, 256)).alias("digest")
        )
    )
    groups = hashed.groupBy("digest").agg(
        *aliased(keep_id="min(id)", group_size="count(*)")
    )
    compared = lookup(hashed, groups, "digest", "inner").select(
        "id", "keep_id", "group_size", "digest"
    )
    singletons = fingerprints.join(candidate_ids, "id", "left_anti").selectExpr(
        "id", "id AS keep_id", "1L AS group_size", "digest"
    )
    extra_cols = aliased(
        kept="id <=> keep_id",
        **({digest_col: "lower(hex(digest))"} if digest_col else {}),
    )
    return compared.unionByName(singletons).select(
        F.col("id").alias(id_col), "keep_id", "group_size", *extra_cols
    )
