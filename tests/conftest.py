"""Shared pytest fixtures for the Spark session and test data directories."""

import os
import sys
from contextlib import contextmanager
from pathlib import Path

import pytest

from matchloom.session import build_session
from matchloom.sources.outputs import OutputTable
from matchloom.sources.schemas import TABLE_SCHEMAS
from matchloom.streaming.runner import StreamRun
from tests.builders import add_file
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """Local Spark session in a time zone with daylight saving time; results must not depend on the time zone."""
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        # Checksum files would double the number of small files that the jobs write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("matchloom-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_folder(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_sample_dir():
    """Directory of sample tables small enough for an all-pairs comparison."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables with about a thousand envelopes."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Directory of sample tables large enough to evaluate a model on held-out matches."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small tables containing edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in make_edge_case_tables(seed=1).items():
        add_file(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table exists but is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        add_file(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture
def output(tmp_path):
    """Path to an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def run(tmp_path):
    """Fresh output and checkpoint locations for a streaming job."""
    return StreamRun(str(tmp_path / "output"), str(tmp_path / "checkpoint"))


@pytest.fixture
def inbox(tmp_path):
    """Path to an input directory that does not exist yet."""
    return str(tmp_path / "data")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore the originals on teardown."""
    original_conf = {}

    def override_conf(values):
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def crash_after():
    """Return a context manager that simulates a crash after `writes` table commits and asserts that the job fails."""

    @contextmanager
    def simulate_crash(writes):
        original_commit = OutputTable._commit
        call_counter = iter(range(1, 1_000))

        def commit_or_crash(*args, **kwargs):
            call_number = next(call_counter)
            committed = call_number <= writes and original_commit(*args, **kwargs)
            if call_number >= writes:
                raise OSError("simulated crash")
            return committed

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(OutputTable, "_commit", commit_or_crash)
            yield

    return simulate_crash
