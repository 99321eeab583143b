"""Five-stage training data pipeline that converts raw documents to token IDs.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `labels` and `benchmark` tables.
Every stage except the last preserves its input columns, regardless of their names. Texts are never truncated, and
empty input produces empty output.

The joins fill the executor heaps, leaving little off-heap memory. Stages that run Python therefore cap the session's
Arrow batch size at `BATCH_BYTES`. Because their results are lazy, they leave this config set; `run` restores it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.llm.bpe import decode_ids, encode_texts
from matchloom.llm.decontamination import find_contamination
from matchloom.llm.joins import enrich_with_lookup
from matchloom.llm.line_dedup import remove_repeated_lines
from matchloom.llm.near_dedup import find_near_duplicates
from matchloom.llm.queries import toxicity_model, word_tokenizer
from matchloom.llm.tables import read_documents, read_text_table
from matchloom.llm.toxicity import score_toxicity
from matchloom.session import setting, stage

MAX_LOW_QUALITY_FRACTION = 0.2
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents.

    If there are no labels, all rows are kept. Predictions depend only on the text (null is treated as empty), so
    duplicate rows are kept or dropped together.
    """
    _limit_arrow_batch_size(spark)
    model = toxicity_model(
        _nest_input_row(docs), read_text_table(spark, sf_dir, "labels")
    )
    return (
        score_toxicity(_nest_input_row(docs), model)
        .filter("predicted = 0")
        .select("given.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents with too little text remaining.

    A near-duplicate document retains only its edited lines, so the next stage could no longer detect it. A document is
    therefore dropped if it becomes blank or retains under 20% of its characters. `n_chars` is updated to match the new
    text. Rows with originally null or blank text, or with no ID, are kept. Duplicate rows get the same text.
    """
    has_enough_text = rf"text RLIKE '\\S' AND length(text) >= {MAX_LOW_QUALITY_FRACTION} * length(given.text)"
    cleaned = remove_repeated_lines(_nest_input_row(docs)).filter(
        f"n_removed = 0 OR ({has_enough_text})"
    )
    row = F.col("given").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, n_chars).otherwise(F.col("given.n_chars")),
        )
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest `doc_id` in each near-duplicate cluster.

    Documents with no words or no ID are always kept. Rows that share an ID are all kept if any of them is the first
    in its cluster, and all dropped otherwise.
    """
    _limit_arrow_batch_size(spark)
    keep_flags = (
        find_near_duplicates(docs)
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.bool_or("kept").alias("kept"))
    )
    duplicate_ids = stage(keep_flags.filter("NOT kept").select("key"))
    flagged = enrich_with_lookup(
        _nest_input_row(docs),
        F.col("doc_id"),
        duplicate_ids,
        lambda duplicate: {"kept": duplicate.isNull()},
    )
    return flagged.filter("kept").select("given.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept or dropped together.
    """
    _limit_arrow_batch_size(spark)
    flagged = find_contamination(
        _nest_input_row(docs), read_text_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("given.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its `doc_id`, `token_ids`, `n_tokens` and the SHA-256 of the decoded text.

    Null text is treated as empty and produces no tokens. Duplicate rows are encoded separately.
    """
    _limit_arrow_batch_size(spark)
    tokenizer = word_tokenizer()
    # Earlier stages have grown the executor heaps, leaving little memory for Python workers.
    return decode_ids(
        encode_texts(docs, tokenizer, slab_bytes=2 << 20), tokenizer
    ).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to shared storage and reading it back."""
    docs = read_documents(spark, sf_dir)
    with setting(spark, _BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES)):
        for _, stage_fn in STAGES:
            docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size. By default a batch holds up to 10,000 texts, and each task keeps several copies off-heap."""
    spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def _nest_input_row(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and the full row as a `given` struct to avoid name collisions with operator columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("given"))
