"""Predefined queries that run each text operator on its full input table in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased
from matchloom.llm.batches import release_freed_memory
from matchloom.llm.bpe import BpeTokenizer, decode_ids, encode_texts
from matchloom.llm.decontamination import find_contamination
from matchloom.llm.exact_dedup import find_exact_duplicates
from matchloom.llm.html_extraction import extract_main_text, infer_wrappers, parse_pages
from matchloom.llm.joins import enrich_with_lookup
from matchloom.llm.language_model import score_pseudo_likelihood, train_language_model
from matchloom.llm.line_dedup import remove_repeated_lines
from matchloom.llm.near_dedup import SimilarityConfig, find_near_duplicates
from matchloom.llm.packing import tokenize_and_split, pack_pieces
from matchloom.llm.pii import BASE_RECOGNIZERS, find_pii
from matchloom.llm.tables import read_documents, read_text_table
from matchloom.llm.token_alignment import align_tokens, score_links
from matchloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from matchloom.llm.vocabularies import ByteLevelVocabulary, SentencePieceVocabulary
from matchloom.operators.skew import repartition_small_input

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"

HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 = 2"
"""Selects the quarter of the documents whose labels are held out from training for evaluation."""


def reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query. Only available for queries expressible in SQL."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir) / name


def word_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the BPE tokenizer used by the predefined queries."""
    tokenizer = BpeTokenizer(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    release_freed_memory()
    return tokenizer


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents outside the holdout set."""
    train_labels = labels.filter(f"NOT ({HOLDOUT_PREDICATE})").selectExpr(
        "doc_id AS key", "toxic"
    )
    return train_toxicity(
        enrich_with_lookup(
            docs, F.col("doc_id"), train_labels, lambda label: {"toxic": label["toxic"]}
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster (four-word shingles, Jaccard >= 0.8)."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4, percent=80)
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood and pseudo-perplexity under a model trained on the full corpus."""
    docs = read_documents(spark, data_dir)
    return score_pseudo_likelihood(docs, train_language_model(docs))


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest for the four base kinds, and the spans of all kinds."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        *aliased(
            base_sha256=F.sha2(format_spans(filter_spans(*base_kinds)), 256),
            spans=format_spans(F.col("pii_spans")),
        ),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate and markup."""
    pages = parse_pages(
        repartition_small_input(read_text_table(spark, data_dir, "pages"), "page_id")
    )
    extracted = extract_main_text(pages, infer_wrappers(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the first id and size of its exact-duplicate group, and its normalised text's digest."""
    return find_exact_duplicates(
        read_documents(spark, data_dir), digest_col="text_sha256"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through the tokenizer; return its token count and the digests of its ids and text."""
    tokenizer = word_tokenizer()
    return decode_ids(
        encode_texts(read_documents(spark, data_dir), tokenizer), tokenizer
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or reordered, and list the matching item ids."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_text_table(spark, data_dir, "benchmark")
    )
    return contamination.select("doc_id", "contaminated", "coverage", "item_ids")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    cleaned = remove_repeated_lines(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed", "removed_lines")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the holdout labels."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(
        docs, toxicity_model(docs, read_text_table(spark, data_dir, "labels"))
    )
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens, and score the links by frequency."""
    byte_vocab = ByteLevelVocabulary(
        tokenizer_path(BYTE_TOKENIZER_FILE), plain_specials=True
    )
    piece_vocab = SentencePieceVocabulary(tokenizer_path(PIECE_TOKENIZER_FILE))
    aligned = align_tokens(
        read_documents(spark, data_dir), byte_vocab, piece_vocab, link_rule="end"
    )
    array_cols = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "a_cuts",
        "n_links": "a_linked",
    }
    size_cols = {
        name: F.size(column).cast("long") for name, column in array_cols.items()
    }
    with_stats = aligned.withColumns(
        {**size_cols, "groups_sha256": F.expr("IF(groups = '', '', sha2(groups, 256))")}
    )
    scored = score_links(with_stats, "doc_id", *size_cols, "groups_sha256")
    return scored.select("doc_id", *size_cols, "n_best", "count_sum", "groups_sha256")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences; return each piece's position and token id checksum."""
    vocabulary = ByteLevelVocabulary(tokenizer_path(TOKENIZER_FILE))
    pieces = tokenize_and_split(read_documents(spark, data_dir), vocabulary, end_id=0)
    return pack_pieces(
        pieces.selectExpr("* EXCEPT (tokens)", "crc32(tokens) AS ids_crc32")
    )
