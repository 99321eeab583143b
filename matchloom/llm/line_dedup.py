"""Remove near-duplicate lines using an exact set-similarity join.

1. Tokenize and hash each line once. Deduplicate lines with identical token sets, keeping the first.
2. Count token frequencies across the distinct sets, and sort each set rarest token first.
3. Build an inverted index on each line's prefix tokens. Lines that share a posting list must pass the length and
   positional filters (Xiao et al., 2008) and a parity bitmap filter (Sandes et al., 2020). None has false negatives.
4. Verify the remaining candidate pairs against their tokens, and remove the later line of each match.

One earlier match is enough to remove a line. Lines in a hot posting list are therefore compared with a representative
line first, and only those not removed are compared with the rest of the list. This avoids generating every pair in a
large cluster of similar lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased, with_columns_once
from matchloom.llm.expressions import let
from matchloom.llm.joins import enrich_with_lookup, tiled_join
from matchloom.llm.line_outlines import (
    HASH_BITS,
    LEVELS_PER_DOUBLING,
    LONG_LINE,
    TOKENS_PER_EXTRA_HIT,
    split_lines,
    build_set_signatures,
    pieces,
    token_sets,
)
from matchloom.operators.skew import estimate_size_bytes, lookup
from matchloom.session import stage, staged_result

_HOT_LIST_THRESHOLD = 16
_EXTRA_HITS = f"(least(a.size, b.size) div {TOKENS_PER_EXTRA_HIT})"

# Posting lists with at least 2 ** _LONG_LIST_BITS entries are compared in tiles instead of in a single task.
_LONG_LIST_BITS = 12


def remove_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 80,
    rarity_bits: int | None = None,
) -> DataFrame:
    """Remove each line whose token set has a Jaccard similarity of at least `percent` with any earlier line.

    Rewrites the text column and adds `n_lines`, `n_removed` and `removed_lines` (zero-based). Lines are split on line
    feeds and ordered by id, then position. Tokens are split on ASCII whitespace and compared exactly. An earlier line
    counts as a match even if it is itself removed. Blank lines are always kept.

    Token frequencies are counted in a table of 2 ** `rarity_bits` hash buckets that is sent to every task. More buckets
    make the join cheaper on a large vocabulary but never change the result. The default is about one bucket per
    kilobyte of input, capped at a 16 MB table. Only native Spark expressions are used.

    Null and empty texts, and rows with a null id, are left unchanged. Rows with the same id and text are treated as one
    document and get the same result; different texts with the same id are ordered by hash. Empty input returns an empty
    result. Other columns pass through unless an added column overwrites them. Invalid UTF-8 is treated as U+FFFD.
    """
    if not 5 <= percent <= 100:
        raise ValueError("percent must be from 5 to 100")
    text = _raw_text(text_col)
    doc_key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"))
    texts = docs.filter(F.col(id_col).isNotNull()).select(
        doc_key.alias("doc"), text.alias("text")
    )

    bitmaps = _kept_lines(
        texts,
        percent,
        rarity_bits or min(max((estimate_size_bytes(docs) >> 10).bit_length(), 16), 24),
    )
    enriched = enrich_with_lookup(
        docs, doc_key, bitmaps, lambda match: {"removed_lines": match["bits"]}
    )
    return _drop_removed_lines(enriched, id_col, text_col)


def _raw_text(text_col: str) -> Column:
    """Return the text, with null as an empty string. Skips UTF-8 sanitization because splitting repairs it anyway."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


@staged_result
def _kept_lines(texts: DataFrame, percent: int, rarity_bits: int) -> DataFrame:
    exploded = texts.select(
        "doc", F.posexplode(split_lines("text")).alias("number", "line")
    )
    sets = token_sets(exploded.selectExpr("struct(doc, number) AS node", "line"))
    lines = stage(
        build_set_signatures(sets, percent, rarity_bits).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    postings = stage(_candidate_postings(lines, percent))
    candidate_lines = stage(_lookup_lines(texts, postings.select("node").distinct()))

    first_pass_duplicates = stage(
        _verify_pairs(
            _pair_with_representatives(postings, percent), candidate_lines, percent
        )
    )
    postings = postings.drop("copies")
    probes = postings.join(first_pass_duplicates, "node", "left_anti")
    hits = tiled_join(
        probes, postings, f"{_candidate_filter_sql(percent)} AND b.node < a.node"
    )
    pairs = (
        hits.groupBy(*aliased(node="a.node", earlier="b.node", extra=_EXTRA_HITS))
        .count()
        .filter("count > extra")
    )
    duplicates = first_pass_duplicates.unionByName(
        _verify_pairs(pairs, candidate_lines, percent)
    )
    return _kept_line_bitmaps(lines, duplicates)


def _kept_line_bitmaps(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Build each document's bitmap of kept lines as 64-bit words. Duplicates appear twice, so XOR clears their bits."""
    return (
        lines.select("node")
        .union(duplicates)
        .groupBy(*aliased(key="node.doc", word="shiftright(node.number, 6)"))
        .agg(*aliased(bits="bit_xor(shiftleft(1L, node.number))"))
        .groupBy("key")
        .agg(*aliased(bits="map_from_entries(collect_list(struct(word, bits)))"))
    )


def _drop_removed_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Drop non-blank lines that are not set in the kept-line bitmap, which `removed_lines` holds on input."""

    def filter_lines(lines: Column) -> Column:
        def should_keep(line: Column, index: Column) -> Column:
            is_kept = (
                F.getbit(F.col("removed_lines")[F.shiftright(index, 6)], index % 64)
                == 1
            )
            return F.when(is_kept | F.col(id_col).isNull(), True).otherwise(
                ~line.rlike(r"\S")
            )

        def build_result(masked: Column) -> Column:
            removed = F.filter(
                F.sequence(F.lit(0), F.size(masked) - 1),
                lambda index: masked[index].isNull(),
            )
            return F.struct(
                *aliased(
                    rest=F.concat_ws("\n", masked), gone=removed, total=F.size(masked)
                )
            )

        return let(
            F.transform(
                lines, lambda line, index: F.when(should_keep(line, index), line)
            ),
            build_result,
        )

    # Unlike a plain column, a generator is not inlined into downstream filters, so each text is processed only once.
    result_expr = F.explode(
        F.array(let(F.split(_raw_text(text_col), "\n"), filter_lines))
    )
    result = F.col("removed_lines")
    original_text = F.col(text_col)
    return docs.withColumn("removed_lines", result_expr).withColumns(
        {
            text_col: F.when(F.size(result["gone"]) > 0, result["rest"]).otherwise(
                original_text
            ),
            "n_lines": F.when(original_text != "", result["total"]).otherwise(0),
            "n_removed": F.size(result["gone"]),
            "removed_lines": result["gone"],
        }
    )


def _candidate_filter_sql(percent: int) -> str:
    """Build the SQL predicate for the bitmap, length and positional filters on postings `a` and `b`.

    `rest` counts the tokens from the indexed token onward. The bitmap filter is the most selective, so it runs first.
    The second bitmap word is used only if every line long enough to match `a` has one.
    """
    one_word = "bit_count(a.parity ^ b.parity)"
    two_words = "bit_count(a.parity ^ b.parity ^ a.odd_parity ^ b.odd_parity) + bit_count(a.odd_parity ^ b.odd_parity)"
    total_size = "(a.size + b.size)"
    distance = f"if(a.size > {100 * LONG_LINE // percent}, {two_words}, {one_word})"
    return (
        f"{100 + percent}L * {distance} <= {100 - percent}L * {total_size} "
        f"AND 100L * least(a.size, b.size) >= {percent}L * greatest(a.size, b.size) "
        f"AND {100 + percent}L * (least(a.rest, b.rest) + {_EXTRA_HITS}) >= {percent}L * {total_size}"
    )


def _find_skewed_keys(lines: DataFrame) -> DataFrame:
    """Return the `key` of each posting list too long for one task. Only tokens at least that frequent need counting."""
    min_key = (_LONG_LIST_BITS * LEVELS_PER_DOUBLING) << HASH_BITS
    prefix_keys = lines.filter(f"try_element_at(prefix, -1) >= {min_key}").selectExpr(
        "explode(prefix) AS key"
    )
    key_counts = prefix_keys.filter(f"key >= {min_key}").groupBy("key").count()
    return stage(key_counts.filter(f"count >= {1 << _LONG_LIST_BITS}").select("key"))


def _candidate_postings(lines: DataFrame, percent: int) -> DataFrame:
    """Return the prefix postings that may produce a match, each with its line's `node` and `copies`.

    Most postings have no counterpart that passes the filters. A semi-join prunes them, stopping at the first match.
    Postings with a skewed key are joined only to their own line here, so all of them are retained.
    """
    signature_cols = ["row", "size", "parity", "odd_parity"]
    # There are no nulls, but Parquet columns are read as nullable and the join would null-check each one per pair.
    exploded = lines.selectExpr(
        *signature_cols, "posexplode(prefix) AS (place, list)"
    ).fillna(0)
    # Keys are non-negative, so the bitwise complement flags a skewed key without widening the shuffled rows.
    key = F.col("list")
    complement = F.bitwise_not("list")
    postings = enrich_with_lookup(
        exploded.selectExpr("list", *signature_cols, "size - place AS rest"),
        key,
        _find_skewed_keys(lines),
        lambda skew_match: {
            "list": F.when(skew_match.isNull(), key).otherwise(complement)
        },
    )
    keys_equal = " = ".join(
        f"if({side}.list < 0, ~{side}.row, {side}.list)" for side in "ab"
    )
    join_condition = F.expr(
        f"{keys_equal} AND ({_candidate_filter_sql(percent)} AND a.row != b.row OR a.list < 0)"
    )
    candidates = postings.alias("a").join(
        postings.alias("b"), join_condition, "left_semi"
    )
    unflagged = candidates.withColumn("list", F.greatest(key, complement))
    return unflagged.join(lines.select("row", "node", "copies"), "row").drop("row")


def _lookup_lines(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Look up the `line` text for each `node`."""
    line_numbers = stage(
        nodes.groupBy(*aliased(key="node.doc")).agg(
            *aliased(numbers="collect_list(node.number)")
        )
    )
    enriched = enrich_with_lookup(
        texts, F.col("doc"), line_numbers, lambda match: {"numbers": match["numbers"]}
    )
    split_docs = with_columns_once(
        enriched.filter("numbers IS NOT NULL"), lines=split_lines("text")
    )
    selected = split_docs.selectExpr(
        "doc", "inline(transform(numbers, n -> struct(n AS number, lines[n] AS line)))"
    )
    return selected.selectExpr("struct(doc, number) AS node", "line")


def _pair_with_representatives(postings: DataFrame, percent: int) -> DataFrame:
    """Pair each line with at most one hot posting list's representative, chosen by most copies, then earliest line."""
    representative_sql = (
        "min(struct(-copies AS rank, node, size, rest, parity, odd_parity))"
    )
    hot_lists = stage(
        postings.groupBy("list")
        .count()
        .filter(f"count > {_HOT_LIST_THRESHOLD}")
        .select("list")
    )
    postings = lookup(postings, hot_lists, "list", "left_semi")
    representatives = postings.groupBy("list").agg(*aliased(b=representative_sql))
    return (
        lookup(
            postings.selectExpr("list", "struct(*) AS a"),
            representatives,
            "list",
            "inner",
        )
        .filter(f"{_candidate_filter_sql(percent)} AND a.node != b.node")
        .groupBy(*aliased(line="a.node"))
        .agg(*aliased(head="min(struct(b.rank, b.node)).node"))
        .selectExpr("greatest(line, head) AS node", "least(line, head) AS earlier")
    )


def _verify_pairs(
    pairs: DataFrame, candidate_lines: DataFrame, percent: int
) -> DataFrame:
    """Return each `node` whose Jaccard similarity with a paired `earlier` line meets the threshold."""
    with_later_line = lookup(pairs, candidate_lines.toDF("node", "a"), "node", "inner")
    line_pairs = lookup(
        with_later_line, candidate_lines.toDF("earlier", "b"), "earlier", "inner"
    )
    is_similar = f"{100 + percent}L * size(array_intersect(a, b)) >= {percent}L * (size(a) + size(b))"
    sets = aliased(
        **{
            side: F.array_remove(F.array_distinct(pieces(side)), "")
            for side in ("a", "b")
        }
    )
    return (
        line_pairs.select("node", F.inline(F.array(F.struct(*sets))))
        .filter(is_similar)
        .select("node")
        .distinct()
    )
