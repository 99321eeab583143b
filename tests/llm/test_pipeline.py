"""Test the corpus pipeline. The insults here are made up for the tests."""

from random import Random

import pytest

import corpus_pipeline
from matchloom.llm import batches
from matchloom.session import stage
from tests.llm.corpus import replace_random_words, words

SCHEMA = "doc_id long, text string, n_chars long, score string, kept string, contaminated string, given string"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def data_dir(spark, tmp_path):
    def write_tables(texts, labels, benchmark_items):
        rows = [
            (doc_id, text, text and len(text) or None, "a", "b", None, "d")
            for doc_id, text in texts
        ]
        spark.createDataFrame(rows, SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    rng = Random(9)
    texts = {doc_id: " ".join(words(rng, 60)) for doc_id in range(200)}
    toxic_ids = set(range(100, 130))
    texts |= {doc_id: f"{texts[doc_id]} you grobnak snivelwort" for doc_id in toxic_ids}
    benchmark_item = words(rng, 30)
    original = words(rng, 200)
    near_duplicate = replace_random_words(rng, original, 1)
    texts |= {
        200: texts[0],
        201: "a new line\nline a new",
        202: " ".join(original),
        203: "\n".join(
            " ".join(near_duplicate[start : start + 50]) for start in range(0, 200, 50)
        ),
        204: " ".join([*words(rng, 50), *benchmark_item[15:], *benchmark_item[:15]]),
        205: None,
        206: "",
        207: " ".join(words(rng, 50_000)),
        208: f"a scrap\n{texts[1]}",
        None: "no id",
    }
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(125)] + [
        (150, None)
    ]
    input_dir = data_dir(
        [*texts.items(), (5, texts[5])], labels, [(1, " ".join(benchmark_item))]
    )

    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    expected_ids = set(texts)
    for (_, transform), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {200, 208}, {203}, {204}]
    ):
        docs_df, expected_ids = (
            stage(transform(spark, docs_df, input_dir)),
            expected_ids - removed_ids,
        )
        assert docs_df.dtypes == expected_dtypes
        assert {row.doc_id for row in docs_df.collect()} == expected_ids
    assert tuple(docs_df.filter("doc_id = 201").first()) == (
        201,
        "a new line",
        10,
        "a",
        "b",
        None,
        "d",
    )
    tokenized_rows = corpus_pipeline.tokenize(spark, docs_df, input_dir).collect()
    assert len(tokenized_rows) == len(expected_ids) + 1
    assert all(
        row.n_tokens == len(row.token_ids)
        and bool(row.n_tokens) == bool(texts[row.doc_id])
        for row in tokenized_rows
    )


@pytest.mark.parametrize("name", ["toxicity", "bpe"])
def test_python_workers_receive_large_partition_in_small_arrow_batches(
    spark, data_dir, settings, monkeypatch, name
):
    original_slabs = batches.slabs

    def slabs_with_size_check(input_batches, *args):
        for batch in input_batches:
            if batch.nbytes > 5 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_slabs([batch], *args)

    monkeypatch.setattr(batches, "slabs", slabs_with_size_check)
    settings({BATCH_SETTING: "64m", "spark.sql.shuffle.partitions": "1"})
    input_dir = data_dir([], [(doc_id, doc_id % 2) for doc_id in range(500)], [])
    docs_df = spark.range(500, numPartitions=1).selectExpr(
        "id AS doc_id", "concat(id, repeat(' word', 4000)) AS text"
    )
    assert (
        stage(dict(corpus_pipeline.STAGES)[name](spark, docs_df, input_dir)).count()
        <= 500
    )


def test_run_preserves_batch_size_config(spark, data_dir, settings, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    settings({BATCH_SETTING: "64m"})
    assert corpus_pipeline.run(spark, data_dir([(1, "a text")], [], [])).count() == 1
    assert spark.conf.get(BATCH_SETTING) == "64m"


def test_empty_input_returns_no_rows(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir([], [], [])).collect() == []


def test_line_dedup_drops_mostly_duplicated_document(spark, data_dir):
    rng = Random(3)
    lines = [" ".join(words(rng, 30)) for _ in range(12)]
    texts = [
        lines,
        [*lines[:5], "a short edit", *lines[6:]],
        [lines[0], " ".join(words(rng, 30))],
    ]
    input_dir = data_dir(
        [(doc_id, "\n".join(text)) for doc_id, text in enumerate(texts)], [], []
    )
    deduped_df = corpus_pipeline.drop_repeated_lines(
        spark, spark.read.parquet(f"{input_dir}/documents.parquet"), input_dir
    )
    assert {row.doc_id: row.text for row in deduped_df.collect()} == {
        0: "\n".join(lines),
        2: texts[2][1],
    }
