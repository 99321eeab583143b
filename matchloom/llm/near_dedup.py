"""Near-duplicate document detection using an inverted index over MinHash signatures.

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node is added to one posting list per signature coordinate and value. A pair is a candidate if it collides in
   enough lists.
3. Prefix filtering: a candidate pair must share one of each node's shortest lists (its prefix). Only prefix lists are
   joined; the long lists are skipped, and their collisions are counted by comparing the two signatures.
4. Candidates are verified on their full shingle sets, and the matches are grouped into connected components.

A large group of near-duplicates would produce a quadratic number of edges. To avoid this, members of a hot posting list
are first compared only with its most representative node, the hub. Those that match form a star cluster, within which
no further comparisons are needed.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased, union_all
from matchloom.llm.batches import distinct, with_computed_columns
from matchloom.llm.expressions import sanitized_text
from matchloom.llm.joins import tiled_join
from matchloom.llm.words import (
    HASH_BASE,
    mix64,
    hash_lowercase_words,
    compute_rolling_hashes,
)
from matchloom.operators.graph import connected_components
from matchloom.operators.skew import filter_by_keys, lookup
from matchloom.session import stage, staged_result

_HOT_LIST_THRESHOLD = 16
_STAR_PASSES = 8
_BITMAP_WORDS = 16
_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two documents match if their word shingle sets have a Jaccard similarity of `percent` or more."""

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-7
    """Maximum false negative probability for a pair exactly at the similarity threshold."""

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.min_collisions < 1:
            raise ValueError(
                "percent must be at most 100, and high enough for this number of coordinates"
            )

    @cached_property
    def min_collisions(self) -> int:
        """The highest signature collision threshold that keeps false negatives within `miss_rate`."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def sketch(self, texts: pa.Array) -> dict[str, list]:
        """Compute each text's set of 64-bit shingle hashes, with its size, digest, signature and parity bitmap."""
        multipliers = mix64(
            np.arange(1, self.coordinates + 1, dtype=np.uint64) * HASH_BASE
        ) | np.uint64(1)

        def compute_signature(shingles: np.ndarray) -> np.ndarray:
            chunks = np.array_split(shingles, len(shingles) // _SHINGLES_PER_STEP + 1)
            chunk_minima = [
                np.outer(chunk, multipliers).min(axis=0, initial=~np.uint64(0))
                for chunk in chunks
            ]
            return np.min(chunk_minima, axis=0).view(np.int64)

        def compute_bitmap(shingles: np.ndarray) -> np.ndarray:
            n_bits = 64 * _BITMAP_WORDS
            return np.packbits(
                np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
                & 1
            ).view(np.int64)

        rolling_hashes = (
            compute_rolling_hashes(words, min(self.shingle_words, len(words)))
            for words in hash_lowercase_words(texts)
        )
        shingle_sets = [distinct(mix64(hashes)) for hashes in rolling_hashes]
        return {
            "shingles": [shingles.view(np.int64) for shingles in shingle_sets],
            "size": [len(shingles) for shingles in shingle_sets],
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            "signature": list(map(compute_signature, shingle_sets)),
            "bitmap": list(map(compute_bitmap, shingle_sets)),
        }

    def possible(self) -> str:
        """Return a SQL prefilter on the sizes and bitmaps of `a` and `b` that never rejects a true match.

        Each differing bitmap bit implies a shingle that is in only one of the two sets.
        """
        hamming_dist = " + ".join(
            f"bit_count(a.bitmap[{word}] ^ b.bitmap[{word}])"
            for word in range(_BITMAP_WORDS)
        )
        return (
            f"100 * least(a.size, b.size) >= {self.percent} * greatest(a.size, b.size) "
            f"AND {100 + self.percent} * ({hamming_dist}) <= {100 - self.percent} * (a.size + b.size)"
        )

    def confirmed(self) -> str:
        """Return a SQL predicate checking that `a` and `b` meet the collision and exact Jaccard thresholds."""
        collisions = "size(array_remove(zip_with(a.signature, b.signature, (x, y) -> x = y), false))"
        intersection_size = "size(array_intersect(a.shingles, b.shingles))"
        return (
            f"{collisions} >= {self.min_collisions} "
            f"AND {100 + self.percent}L * {intersection_size} >= {self.percent} * (a.size + b.size)"
        )


@staged_result
def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with too few words for a full shingle becomes
    a single shingle. Null, empty or blank texts have no shingles; like rows with a null id, they match nothing and are
    kept. Rows with duplicate ids are each evaluated on their own text. Other columns are ignored, and empty input
    returns an empty result.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), sanitized_text(text_col).alias("text")
    )
    sketched = with_computed_columns(
        texts,
        "size long, digest binary, signature array<long>",
        similarity.sketch,
        F.col("text"),
    )
    sketches = stage(
        sketched.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    nodes = stage(
        sketches.filter("size > 0 AND id IS NOT NULL")
        .groupBy("digest")
        .agg(*aliased(node="min(struct(id, row))"))
    )

    prefixes = stage(_prefixes(sketches, nodes, similarity))
    candidate_texts = filter_by_keys(texts, prefixes.select("node.id"))
    schema = "size long, digest binary, signature array<long>, bitmap array<long>, shingles array<long>"
    shingle_sets = with_computed_columns(
        candidate_texts, schema, similarity.sketch, F.col("text")
    ).drop("id", "text")
    candidates = stage(
        shingle_sets.dropDuplicates(["digest"]).join(prefixes, "digest").drop("digest")
    )

    star_edges = _build_star_clusters(candidates, similarity)
    edges = star_edges.unionByName(
        _verify_pairs(
            _cross_cluster_candidates(candidates, star_edges, similarity),
            candidates,
            similarity,
        )
    )
    components = (
        connected_components(edges)
        .join(nodes, "node")
        .selectExpr("digest", "component.id AS reached")
    )
    min_ids = nodes.join(components, "digest", "left").selectExpr(
        "digest", "coalesce(reached, node.id) AS first"
    )
    labelled = lookup(sketches, min_ids, "digest").withColumn(
        "first", F.expr("nvl2(id, coalesce(first, id), NULL)")
    )
    output_cols = aliased(n_shingles="size", component_id="first", kept="id <=> first")
    return labelled.select(F.col("id").alias(id_col), *output_cols)


def _prefixes(
    sketches: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return nodes that can reach `min_collisions`, with their `prefix` lists and those lists' total length (`pull`).

    A signature value alone identifies its posting list, since each coordinate uses a different hash function.
    Singleton lists sort first in any prefix and yield no pairs, so they only shorten the prefix.
    """
    representatives = nodes.withColumn("row", F.col("node.row"))
    postings = sketches.join(representatives, "row", "left_semi").selectExpr(
        "row", "explode(signature) AS list"
    )
    shared_lists = (
        postings.groupBy("list").agg(*aliased(length="count(*)")).filter("length > 1")
    )
    suffix_length = similarity.min_collisions - 1
    return (
        lookup(postings, shared_lists, "list", "inner")
        .groupBy("row")
        .agg(*aliased(lists="sort_array(collect_list(struct(length, list)))"))
        .filter(f"size(lists) > {suffix_length}")
        .withColumn("lists", F.expr(f"slice(lists, 1, size(lists) - {suffix_length})"))
        .join(representatives, "row")
        .selectExpr(
            "digest",
            "node",
            "lists.list AS prefix",
            "aggregate(lists.length, 0L, (a, b) -> a + b) AS pull",
        )
    )


def _build_star_clusters(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link each `node` in a hot posting list to a matching hub (`neighbour`), repeating while large clusters are found.

    A list's hub is the member with the most widely shared prefix, typically the original among its edited copies.
    Each node is compared with its highest-`pull` hub, and with the hub of its shortest list in case the first only
    shares a passage with it. Star clustering is only an optimization: the remaining pairs are still compared in full.
    """
    unassigned = candidates.select("node", "pull", "prefix")
    edge_dfs = []
    for _ in range(_STAR_PASSES):
        postings = unassigned.selectExpr("node", "pull", "explode(prefix) AS list")
        hubs = postings.groupBy("list").agg(
            *aliased(hub="max(struct(pull, node))", length="count(*)")
        )
        hub_pairs = (
            lookup(
                postings,
                hubs.filter(f"length > {_HOT_LIST_THRESHOLD}"),
                "list",
                "inner",
            )
            .groupBy("node")
            .agg(
                *aliased(
                    hubs="array_distinct(array(max(hub), min(struct(length, hub)).hub))"
                )
            )
            .selectExpr("node", "inline(hubs) AS (pull, neighbour)")
        )
        verified = _verify_pairs(hub_pairs, candidates, similarity).groupBy("node")
        edge_dfs.append(
            star_edges := stage(
                verified.agg(
                    *aliased(neighbour="max(struct(pull, neighbour)).neighbour")
                )
            )
        )
        if (
            not star_edges.groupBy("neighbour")
            .count()
            .filter(f"count > {_HOT_LIST_THRESHOLD}")
            .count()
        ):
            break
        unassigned = unassigned.join(star_edges, "node", "left_anti")
    return union_all(*edge_dfs)


def _cross_cluster_candidates(
    candidates: DataFrame, star_edges: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all pairs from different star clusters that share a prefix list and pass the prefilter.

    Unassigned nodes are singleton clusters. In each list, only nodes outside its largest cluster are on the probe side.
    """
    cluster_sizes = star_edges.groupBy("neighbour").agg(*aliased(star_size="count(*)"))
    postings = candidates.join(
        lookup(star_edges, cluster_sizes, "neighbour"), "node", "left"
    ).selectExpr(
        "node",
        "size",
        "bitmap",
        "coalesce(neighbour, node) AS star",
        "star_size",
        "explode(prefix) AS list",
    )
    largest_clusters = postings.groupBy("list").agg(
        *aliased(largest="max(struct(star_size, star)).star")
    )
    probes = lookup(postings, largest_clusters, "list", "inner").filter(
        "star != largest"
    )
    is_unique_pair = "a.star != b.star AND (b.star = a.largest OR a.node < b.node)"
    pairs = tiled_join(
        probes.drop("star_size"),
        postings.drop("star_size"),
        f"{is_unique_pair} AND {similarity.possible()}",
    )
    return pairs.selectExpr("a.node AS node", "b.node AS neighbour").distinct()


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (`node`, `neighbour`) pairs that meet the match criteria."""
    shingle_sets = candidates.selectExpr("node", "struct(size, signature, shingles)")
    with_node_set = lookup(pairs, shingle_sets.toDF("node", "a"), "node", "inner")
    with_both_sets = lookup(
        with_node_set, shingle_sets.toDF("neighbour", "b"), "neighbour", "inner"
    )
    return with_both_sets.filter(similarity.confirmed()).select(*pairs.columns)
