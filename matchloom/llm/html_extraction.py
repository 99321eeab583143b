"""Extract the main text of web pages using a wrapper (page template) inferred from all pages of the same host."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased
from matchloom.llm.article import extract_article_text
from matchloom.llm.batches import with_computed_columns
from matchloom.llm.expressions import sanitized_text
from matchloom.llm.joins import enrich_with_lookup
from matchloom.llm.markup import read_page
from matchloom.llm.wrappers import align_all, from_json, match, to_json
from matchloom.operators.skew import lookup
from matchloom.session import setting, stage, staged_result

LOT_SIZE = 64
"""Target bucket size: the approximate number of pages or intermediate wrappers aligned in one step."""

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"


def parse_pages(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Parse each full page once into a staged table for `infer_wrappers` and `extract_main_text`.

    Each row has the page's `host`, its `tree`, its newline-separated text `blocks`, and a `given` struct of all input
    columns except the HTML. Null HTML is treated as empty, and a null or malformed URL gives an empty host. Duplicate
    rows are preserved, and empty input is supported.
    """

    def parse(html_docs: pa.Array) -> dict[str, list[str]]:
        parsed = list(map(read_page, html_docs.to_pylist()))
        return {
            "tree": [to_json(tree) for tree, _ in parsed],
            "blocks": ["\n".join(blocks) for _, blocks in parsed],
        }

    passthrough = F.struct(
        *(pages[f"`{name}`"] for name in pages.columns if name != html_col)
    )
    host = F.lower(F.regexp_extract(sanitized_text(url_col), _HOST, 1))
    df = pages.select(
        *aliased(given=passthrough, host=host, markup=sanitized_text(html_col))
    )
    with setting(pages.sparkSession, "spark.sql.parquet.compression.codec", "zstd"):
        return stage(
            with_computed_columns(
                df, "tree string, blocks string", parse, F.col("markup")
            ).drop("markup")
        )


@staged_result
def infer_wrappers(parsed: DataFrame) -> DataFrame:
    """Infer a `wrapper` for each `host` by aligning all its pages. Deserialize it with `wrappers.from_json`.

    Pages are bucketed and sorted by a hash of their tree. Each bucket is aligned into a wrapper, and those wrappers are
    merged by tree reduction, so a large host is spread across many tasks and partitioning does not affect the result.

    Duplicate rows and other copies of a page count once. Pages with no host or no text are excluded, and empty input
    gives an empty result.
    """

    def align_buckets(buckets: pa.Array) -> dict[str, list[str]]:
        groups = (bucket.split("\n") for bucket in buckets.to_pylist())
        return {
            "wrapper": [
                (
                    to_json(align_all(list(map(from_json, group))))
                    if group[1:]
                    else group[0]
                )
                for group in groups
            ]
        }

    trees = parsed.filter("host != '' AND blocks != ''").selectExpr(
        "host", "tree AS wrapper"
    )
    bucket_counts = stage(
        parsed.groupBy("host").agg(*aliased(n_lots=f"ceil(count(*) / {LOT_SIZE})"))
    )
    level = lookup(trees, bucket_counts, "host", "inner").withColumn(
        "lot", F.expr("pmod(xxhash64(wrapper), n_lots)")
    )
    sorted_wrappers = r"array_join(sort_array(collect_set(struct(xxhash64(wrapper), wrapper))).wrapper, '\n')"
    n_buckets = LOT_SIZE * (bucket_counts.agg(F.max("n_lots")).first()[0] or 1)
    while n_buckets > 1:
        buckets = level.groupBy("host", "lot").agg(*aliased(members=sorted_wrappers))
        aligned = with_computed_columns(
            buckets, "wrapper string", align_buckets, F.col("members")
        )
        level = aligned.selectExpr("host", "wrapper", f"lot div {LOT_SIZE} AS lot")
        n_buckets = -(-n_buckets // LOT_SIZE)
    return level.drop("lot")


def extract_main_text(parsed: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return the original columns plus `text`: decoded, single-spaced article blocks in page order, one per line.

    Each page is matched against its host's wrapper, which may come from an earlier crawl; see
    `article.extract_article_text` for how slots are selected. If the host has no wrapper, only the page's own tree is
    used. Empty HTML gives empty text, duplicate rows give the same text, and empty input gives an empty result. An
    existing `text` column is replaced.
    """

    def extract(
        wrappers: pa.Array, trees: pa.Array, blocks: pa.Array
    ) -> dict[str, list[str]]:
        load_wrapper = lru_cache(256)(from_json)
        texts = []
        for wrapper, tree, lines in zip(
            wrappers, trees.to_pylist(), blocks.to_pylist()
        ):
            page = (
                match(from_json(tree), load_wrapper(wrapper.as_py()))
                if wrapper.is_valid
                else from_json(tree)
            )
            texts.append(extract_article_text(page, lines.split("\n")))
        return {"text": texts}

    wrapper_lookup = wrappers.selectExpr("host AS key", "wrapper")
    joined = enrich_with_lookup(
        parsed, F.col("host"), wrapper_lookup, lambda row: {"wrapper": row["wrapper"]}
    )
    extracted = with_computed_columns(
        joined, "text string", extract, *map(F.col, ("wrapper", "tree", "blocks"))
    )
    return extracted.select(
        F.col("given").withField("text", F.col("text")).alias("row")
    ).select("row.*")
