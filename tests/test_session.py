"""Test staged tables and the cleanup of their files."""

from pathlib import Path
from urllib.parse import urlparse

from matchloom.session import stage, staged_result


def get_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_staging_small_table_limits_file_count(spark):
    assert (
        len(get_input_files(stage(spark.range(1_000).repartition(50))))
        == spark.sparkContext.defaultParallelism
    )


def test_staged_result_deletes_intermediates_and_keeps_input_and_output(spark):
    intermediate_files = []

    @staged_result
    def double_ids(df):
        intermediate_df = stage(df.selectExpr("2 * id AS id"))
        intermediate_files.extend(get_input_files(intermediate_df))
        return intermediate_df

    @staged_result
    def quadruple_ids(df):
        return double_ids(df=double_ids(df))

    input_df = stage(spark.range(3))
    assert sorted(row.id for row in quadruple_ids(input_df).collect()) == [0, 4, 8]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
    assert input_df.count() == 3
