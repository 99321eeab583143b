"""Output tables that are queried or updated by key."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchloom.functions.columns import union_all
from matchloom.operators.skew import BUCKET_COUNT
from matchloom.session import cached
from matchloom.sources.outputs import BUCKET, OutputTable

BUCKETS_SETTING = "spark.matchloom.keyBuckets"
KEY_BUCKETS = 16
# Empty buckets cost nothing, so use enough to make hash collisions between months or days rare.
CLUSTER_BUCKETS = 4_096


class KeyedTable(OutputTable):
    """A hash-partitioned Parquet table with one row per key. Each batch rewrites only the affected buckets.

    Updating many keys affects every bucket. If updates are clustered, such as in recent months, pass the clustering
    keys as `bucket_by` so that the cost of a batch does not grow with the table's history.

    `BUCKETS_SETTING` overrides the bucket count for new tables. Existing tables keep their original count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, partition_by=[BUCKET])
        self.keys = list(keys)
        self.bucket_by = list(bucket_by)

    @cached_property
    def buckets(self) -> int:
        """The number of buckets."""
        if batches := self.batches():
            return self._description(batches[-1]).get(BUCKET_COUNT, KEY_BUCKETS)
        count = int(
            self.spark.conf.get(
                BUCKETS_SETTING, str(CLUSTER_BUCKETS if self.bucket_by else KEY_BUCKETS)
            )
        )
        if count < 1:
            raise ValueError(f"{BUCKETS_SETTING} must be at least 1")
        return count

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame | None, DataFrame], DataFrame],
        batch: int | None = None,
    ) -> bool:
        """Rewrite the affected buckets with `merge_fn(existing, updates)`. `existing` is None for a new table."""
        if self.has(batch):
            return False
        if not (batches := self.batches()):
            return self._rewrite(merge_fn(None, updates), [], batch)
        # Spark cannot cache a micro-batch that still carries the sort order of its aggregation.
        with cached(updates.repartition(*self.keys)) as updates:
            affected_buckets = self._buckets_of(updates)
            folders = [
                folder
                for bucket, folder in self._bucket_folders().items()
                if bucket in affected_buckets
            ]
            existing = self._load(folders, self._description(batches[-1])).drop(BUCKET)
            return self._rewrite(merge_fn(existing, updates), affected_buckets, batch)

    def upsert(self, df: DataFrame, batch: int | None = None) -> bool:
        """Insert or replace rows by key. Keys must be unique in `df`."""

        def apply_updates(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
            if existing is None:
                return updates
            key = F.struct(*self.keys).alias("_key")
            return (
                existing.select("*", key)
                .join(updates.select(key), "_key", "left_anti")
                .drop("_key")
                .union(updates)
            )

        return self.merge(df, apply_updates, batch)

    def sync(self, df: DataFrame) -> bool:
        """Sync the table to `df`, rewriting only the buckets that differ. Return False if nothing changed."""
        if not self.batches():
            return self._rewrite(df, [], None)
        row_hash = F.sha2(F.to_json(F.struct(*df.columns)), 256).alias("_digest")
        hashes = union_all(
            *(side.select(*self.keys, row_hash) for side in (df, self.read()))
        )
        changed_buckets = self._buckets_of(
            hashes.groupBy(*hashes.columns).count().filter("count = 1")
        )
        return bool(changed_buckets) and self._rewrite(
            df.filter(self._bucket.isin(changed_buckets)), changed_buckets, None
        )

    @property
    def _bucket(self) -> Column:
        return F.pmod(
            F.hash(*map(F.expr, self.bucket_by or self.keys)), F.lit(self.buckets)
        )

    def _describe(self, df: DataFrame, mode: str) -> dict:
        return {**super()._describe(df, mode), BUCKET_COUNT: self.buckets}

    def _buckets_of(self, df: DataFrame) -> list[int]:
        return [bucket for (bucket,) in df.select(self._bucket).distinct().collect()]

    def _rewrite(self, df: DataFrame, buckets: list[int], batch: int | None) -> bool:
        rebalanced = df.withColumn(BUCKET, self._bucket).hint("rebalance", BUCKET)
        return self._commit(
            rebalanced, batch, BUCKET, [f"{BUCKET}={bucket}" for bucket in buckets]
        )


class BucketedTable(OutputTable):
    """A versioned table that Spark buckets and sorts by a join key, so joins on that key never shuffle the table.

    Filters on individual keys benefit from bucket pruning. The files are plain Parquet, so `read_output` also works.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        super().__init__(spark, path)
        self.key = key

    def replace(
        self, df: DataFrame, batch: int | None = None, num_buckets: int | None = None
    ) -> bool:
        """Write a new version, with one bucket per shuffle partition by default."""
        num_buckets = num_buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        return super().replace(
            df.withMetadata(self.key, {BUCKET_COUNT: num_buckets}), batch
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        """Write through the session catalog, which bucketing requires. Dropping the external table keeps its files."""
        table_name = f"matchloom_{uuid.uuid4().hex}"
        num_buckets = df.schema[self.key].metadata[BUCKET_COUNT]
        rebalanced = df.withColumn(
            BUCKET, F.pmod(F.hash(self.key), F.lit(num_buckets))
        ).hint("rebalance", BUCKET)
        writer = (
            rebalanced.drop(BUCKET)
            .write.bucketBy(num_buckets, self.key)
            .sortBy(self.key)
        )
        writer.saveAsTable(table_name, "parquet", path=self._files.absolute(folder))
        self.spark.sql(f"DROP TABLE {table_name}")

    def _load(self, folders: list[str], metadata: dict) -> DataFrame:
        """Read a version, registering it once in the session catalog under a name derived from its path and schema."""
        folder = self._files.absolute(*folders)
        schema = StructType.fromJson(metadata["schema"])
        table_name = (
            f"matchloom_{uuid.uuid5(uuid.NAMESPACE_URL, folder + schema.json()).hex}"
        )
        bucket_spec = schema[self.key].metadata
        columns_ddl = schema.toNullable().toDDL()
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet
                CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {bucket_spec[BUCKET_COUNT]} BUCKETS
                LOCATION {{folder}}""",
            folder=folder,
        )
        return self.spark.table(table_name).withMetadata(self.key, bucket_spec)
