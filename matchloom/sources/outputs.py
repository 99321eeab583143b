"""Output tables with atomic, idempotent batch writes.

A table is a folder of `batch=<n>` subfolders, each holding plain Parquet, JSON or text files and a schema file. Writes
are staged in a hidden folder and then renamed into place, so readers never see a partial batch. Writing an existing
batch ID is a no-op. Like a streaming checkpoint, a table requires atomic renames and a single writer at a time.

This module never deletes data. A retention policy can clean up the hidden `_staging-*` folders left by failed writes
and any data no longer listed in a table's `folders()`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchloom.functions.json_text import KEEP_NULLS
from matchloom.sources.filesystem import FileSystem

BATCH = "batch"
BUCKET = "key_bucket"
# `rows_per_group` for tables that store a full document per row.
DOCUMENTS_PER_GROUP = 1_024
# `rows_per_group` for framed messages, where an archived document takes seven bytes per character.
MESSAGES_PER_GROUP = 256

_SCHEMA_FILE = "_schema.json"


class OutputTable:
    """A job's output table at `path`, written with either `append` or `replace`.

    Parquet readers decode thousands of rows from a row group at once. Set `rows_per_group` to limit this for wide rows.
    Setting it also enables Zstandard, which compresses JSON to less than half the size that the default codec does.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        rows_per_group: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.options = dict(KEEP_NULLS) if file_format == "json" else {}
        if rows_per_group:
            self.options |= {
                "parquet.block.row.count.limit": str(rows_per_group),
                "parquet.compression": "zstd",
            }
        self._files = FileSystem(spark, self.path)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            batch for (batch,) in self._files.numbered_folders(self.path, BATCH)
        )

    def has(self, batch: int | None) -> bool:
        """Return whether a batch has been committed."""
        return batch is not None and self._files.exists(self.folder(batch))

    def append(self, df: DataFrame, batch: int | None = None) -> bool:
        """Append `df` as the given batch, or the next one by default. Return False if it is already committed."""
        return self._commit(df, batch, "append")

    def replace(self, df: DataFrame, batch: int | None = None) -> bool:
        """Replace the table's contents with `df`."""
        return self._commit(df, batch, "replace")

    def folders(self) -> list[str]:
        """Return the current snapshot's folders: all batches, the latest, or a `KeyedTable`'s latest per bucket."""
        return self._content()[0]

    def read(self) -> DataFrame:
        """Read the table's current snapshot."""
        return self._load(*self._content()).drop(BUCKET)

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._load([self.folder(batch)], self._description(batch)).drop(BUCKET)

    def stream(self, schema: StructType | str) -> DataFrame:
        """Read an append-only table as a stream with the given schema, even if it has no batches yet."""
        reader = (
            self.spark.readStream.format(self.file_format)
            .schema(schema)
            .option("recursiveFileLookup", True)
        )
        return reader.load(f"{self.path}/{BATCH}=*")

    def folder(self, batch: int) -> str:
        """Return the path of a batch's folder."""
        return f"{self.path}/{BATCH}={batch}"

    def _content(self) -> tuple[list[str], dict]:
        if not (batches := self.batches()):
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        metadata = self._description(batches[-1])
        if metadata["mode"] == BUCKET:
            return list(self._bucket_folders().values()), metadata
        return (
            list(
                map(
                    self.folder,
                    batches if metadata["mode"] == "append" else batches[-1:],
                )
            ),
            metadata,
        )

    def _bucket_folders(self) -> dict[int, str]:
        bucket_versions = sorted(self._files.numbered_folders(self.path, BATCH, BUCKET))
        return {
            bucket: f"{self.folder(batch)}/{BUCKET}={bucket}"
            for batch, bucket in bucket_versions
        }

    def _description(self, batch: int) -> dict:
        return json.loads(self._files.read(f"{self.folder(batch)}/{_SCHEMA_FILE}"))

    def _load(self, folders: list[str], metadata: dict) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        return self.spark.read.load(
            folders, metadata["format"], schema, basePath=self.path
        ).select(*schema.names)

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.save(
            folder, self.file_format, partitionBy=self.partition_by, **self.options
        )

    def _describe(self, df: DataFrame, mode: str) -> dict:
        return {
            "mode": mode,
            "format": self.file_format,
            "schema": df.schema.jsonValue(),
        }

    def _commit(
        self,
        df: DataFrame,
        batch: int | None,
        mode: str,
        subfolders: Sequence[str] = (),
    ) -> bool:
        """Commit a batch atomically, creating the given `subfolders` even if they are empty."""
        batch = max(self.batches(), default=-1) + 1 if batch is None else batch
        if self.has(batch):
            return False
        staging_path = f"{self.path}/_staging-{uuid.uuid4().hex}"
        self._write(df, staging_path)
        for name in subfolders:
            self._files.make_folder(f"{staging_path}/{name}")
        self._files.write(
            f"{staging_path}/{_SCHEMA_FILE}", json.dumps(self._describe(df, mode))
        )
        self._files.rename(staging_path, self.folder(batch))
        return True


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of any job's output table."""
    return OutputTable(spark, path).read()


def pin_output_setting(spark: SparkSession, folder: str, name: str, value: str) -> bool:
    """Persist an immutable setting for an output folder. Return False if a different value is already pinned."""
    fs = FileSystem(spark, folder)
    path = f"{folder}/_{name}"
    if not fs.exists(path):
        staging_path = f"{folder}/_staging-{uuid.uuid4().hex}"
        fs.write(staging_path, value)
        fs.rename(staging_path, path)
    return fs.read(path) == value
