"""Keyed state, in Spark's state store, for jobs whose result depends on the order of each key's records.

Passing all of a key's records to a stateful function would send a hot key to a single task. To avoid that skew, the work
is split into three steps:

1. Each batch is repartitioned by key and log block, and a key's records in a block are reduced to a small summary.
2. The stateful function folds a key's summaries into its state, and emits the previous state.
3. The batch handler receives the records together with those states, and applies the job's logic with batch operators,
   which distribute a hot key across many tasks.

Calling a stateful Python function costs far more than updating one key. Keys are therefore hashed into groups that each
share one state store row, and one call processes a whole group. A group's timeout is the earliest deadline of its keys.

Spark commits the state together with the source offsets, so a replayed batch sees the same initial states.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from matchloom.functions.columns import ddl, aliased, union_all
from matchloom.operators.skew import OFFSET_BLOCK, lookup
from matchloom.session import staged, unsorted_writes
from matchloom.sources.outputs import pin_output_setting
from matchloom.streaming.runner import StreamRun

STRETCH_RECORDS = 32
"""If a key has more records than this in one block of a batch, they are summarised together instead of individually."""

_STATE_FIELDS = {"reached": "array<bigint>", "state": "string", "held": "string"}
_STATE_STORE_SCHEMA = (
    f"entries array<struct<key binary, {ddl(_STATE_FIELDS)}, deadline bigint>>"
)
# A key's `kind` is `new`, `known`, `late` (a known key with records skipped as out of order), or `expired`.
_OUTPUT_FIELDS = {"key": "binary", "kind": "string", **_STATE_FIELDS}
# `note` is JSON holding a block's segment summaries (`stretches`), a full record's `position`, or a state's `revision`.
_SUMMARY_SCHEMA = pa.schema(
    {"key": pa.binary(), "note": pa.string(), "record": pa.string()}
)
_SUMMARIES_PER_BATCH = 10_000


class _StateEntry(NamedTuple):
    """One key's entry in a state group."""

    reached: list[int]
    state: str
    held: str | None
    deadline: int | None


class StateReducer:
    """Define how a key's records are reduced to its state. The base class only tracks each key's highest position.

    The string attributes are SQL expressions over a record. Facts, summaries and states are small JSON-serialisable
    values.
    """

    key: str
    takes_part = "reason IS NULL"
    position = "array(log_offset)"
    """The array of integers that orders a key's records."""
    block = OFFSET_BLOCK.format("log_offset")
    """Splits the positions into ranges of bounded size."""
    facts = "true"
    """The record fields passed to `summarise`."""
    refuses_late = True
    """Whether a record at or below its key's highest position is skipped, rather than processed on arrival."""
    holds_records = False
    """Whether `holds_last` can ever be true."""

    def summarise(self, facts: list[Any]) -> Any:
        """Reduce consecutive records of a key to a summary that can be applied to any state."""
        return None

    def advance(self, state: dict, summary: Any) -> dict:
        """Return the state after applying a summary. A new key starts with an empty state."""
        return state

    def holds_last(self, state: dict) -> bool:
        """Return whether the key's last record is buffered in full with this state."""
        return False

    def forgets(self, state: dict) -> bool:
        """Return whether this state is equivalent to a new key's, so that it can be removed from the store."""
        return False

    def deadline_ms(self, state: dict) -> int | None:
        """Return the state's expiry time, if any. The state expires once the watermark passes it."""
        return None


@dataclass(frozen=True)
class StatefulBatch:
    """A micro-batch's `records`, the states of their keys `before` the batch, and the states that `expired` in it.

    A state row has the key, the highest position (`reached`), and as JSON the reducer's `state` and the buffered record
    (`held`), if any. `late` is the subset of `before` whose keys received out-of-order records, or None if none did.
    """

    number: int
    records: DataFrame
    before: DataFrame
    expired: DataFrame
    late: DataFrame | None
    n_records: int
    n_before: int

    def refusing_late(self, fold: StateReducer) -> DataFrame:
        """Return the records, setting `reason` to `out_of_order` for those that the reducer skipped.

        When more than `STRETCH_RECORDS` records were summarised together, all are skipped if the first is late.
        """
        if self.late is None:
            return self.records
        reason = F.expr(
            f"IF({fold.takes_part} AND {fold.position} <= reached, 'out_of_order', reason)"
        )
        joined = lookup(self.records, self.late.select(fold.key, "reached"), fold.key)
        return joined.withColumn("reason", reason).select(*self.records.columns)


def start_stateful(
    run: StreamRun,
    name: str,
    records: DataFrame,
    fold: StateReducer,
    handle: Callable[[StatefulBatch], object],
    ticks: DataFrame | None = None,
    amendments: DataFrame | None = None,
) -> StreamingQuery:
    """Start a query that maintains the reducer's state per key, calling `handle` for the first and each non-empty batch.

    `ticks` is a stream of `tick` timestamps. Only these advance the watermark, so no record is dropped for its age.
    `amendments` is a stream of states with a `revision`. Each overwrites its key's state unless the key has since advanced.
    """
    if run.state_groups < 1:
        raise ValueError("state needs at least one group")
    if not pin_output_setting(
        records.sparkSession, run.checkpoint, f"{name}.groups", str(run.state_groups)
    ):
        raise ValueError(
            "this checkpoint has another number of state groups; changing it would lose the keys' states"
        )
    # Both branches read every column of this shuffle, so Spark reuses the exchange and computes the records once.
    repartitioned = records.repartition(fold.key, F.expr(fold.block))
    summaries = repartitioned.selectExpr(
        f"IF({fold.takes_part}, binary({fold.key}), NULL) AS key",
        f"{fold.block} AS block",
        f"to_json(struct({fold.position} AS position, {fold.facts} AS facts)) AS note",
        "to_json(struct(*)) AS record",
    ).mapInArrow(
        partial(_summarise_partition, fold, STRETCH_RECORDS),
        from_arrow_schema(_SUMMARY_SCHEMA),
    )
    if amendments is not None:
        amendment_columns = aliased(
            key=f"binary({fold.key})",
            note="to_json(struct(revision, reached, state))",
            record="held",
        )
        summaries = summaries.unionByName(amendments.select(*amendment_columns))
    summaries = summaries.withColumn(
        "state_group", F.pmod(F.xxhash64("key"), F.lit(run.state_groups))
    )
    if ticks is not None:
        summaries = union_all(summaries, ticks).withWatermark("tick", "0 seconds")
    timeout = (
        GroupStateTimeout.NoTimeout
        if ticks is None
        else GroupStateTimeout.EventTimeTimeout
    )

    def update_state(
        group_key: tuple, chunks: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        # Tick rows have a null group key.
        return (
            iter(())
            if pd.isna(group_key[0])
            else _update_group_state(fold, chunks, group_state)
        )

    states = summaries.groupBy("state_group").applyInPandasWithState(
        update_state, ddl(_OUTPUT_FIELDS), _STATE_STORE_SCHEMA, "append", timeout
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Any task downstream of the stateful operator, even through a cache, reports metrics for every state store
        # partition. Staging to files truncates the lineage, so this cost is paid once instead of on each handler pass.
        flagged = batch_df.withColumn("_is_state", F.expr("int(_state IS NOT NULL)"))
        with ExitStack() as stack:
            with unsorted_writes(batch_df.sparkSession, 2):
                staged_df = stack.enter_context(staged(flagged, "_is_state"))
            batch_records = staged_df.where("_is_state = 0").drop("_state", "_is_state")
            batch_states = staged_df.where("_is_state = 1").select("_state.*")
            counts = dict(staged_df.groupBy("_state.kind").count().collect())

            def filter_states(*kinds: str) -> DataFrame:
                return _select_state_columns(
                    batch_states.where(F.col("kind").isin(*kinds)), fold
                )

            if counts or batch_id == 0:
                late = filter_states("late") if "late" in counts else None
                sizes = counts.get(None, 0), counts.get("known", 0) + counts.get(
                    "late", 0
                )
                handle(
                    StatefulBatch(
                        batch_id,
                        batch_records,
                        filter_states("known", "late"),
                        filter_states("expired"),
                        late,
                        *sizes,
                    )
                )

    return run.start_batches(
        union_all(states.selectExpr("struct(*) AS _state"), repartitioned),
        name,
        process_batch,
    )


def read_states(
    spark: SparkSession, run: StreamRun, name: str, fold: StateReducer
) -> DataFrame:
    """Read a query's committed states from its checkpoint, with the same schema as the states of a `StatefulBatch`."""
    state_store = spark.read.format("statestore").load(run.checkpoint_of(name))
    return _select_state_columns(
        state_store.select(F.inline("value.groupState.entries")), fold
    )


def _select_state_columns(states: DataFrame, fold: StateReducer) -> DataFrame:
    return states.select(*aliased(**{fold.key: "string(key)"}), *_STATE_FIELDS)


def _summarise_partition(
    fold: StateReducer, stretch_records: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's summary rows. Full records stream through per batch; only positions and facts are buffered."""
    buffered = []
    for batch in batches:
        batch = batch.filter(batch["key"].is_valid())
        buffered.append(batch.drop_columns("record"))
        if fold.holds_records:
            yield _get_last_records(batch)
    summaries = (
        _summarise_blocks(fold, stretch_records, pa.Table.from_batches(buffered))
        if buffered
        else iter(())
    )
    while chunk := list(islice(summaries, _SUMMARIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _SUMMARY_SCHEMA)


def _get_last_records(batch: pa.RecordBatch) -> pa.RecordBatch:
    positions = (
        json.loads(metadata)["position"] for metadata in batch["note"].to_pylist()
    )
    last_index_by_key = {
        key: index
        for _, key, index in sorted(
            zip(positions, batch["key"].to_pylist(), range(len(batch)))
        )
    }
    return batch.take(pa.array(last_index_by_key.values(), pa.int64())).select(
        _SUMMARY_SCHEMA.names
    )


def _summarise_blocks(
    fold: StateReducer, stretch_records: int, records: pa.Table
) -> Iterator[dict]:
    """Yield one row per key and block, with the first position, last position and summary of each of its segments."""
    sorted_batches = records.sort_by(
        [("key", "ascending"), ("block", "ascending")]
    ).to_batches(_SUMMARIES_PER_BATCH)
    for (key, _), block_rows in groupby(
        (row for batch in sorted_batches for row in batch.to_pylist()),
        itemgetter("key", "block"),
    ):
        sorted_records = sorted(
            (json.loads(row["note"]) for row in block_rows), key=itemgetter("position")
        )
        segments = [
            (
                segment[0]["position"],
                segment[-1]["position"],
                fold.summarise([record["facts"] for record in segment]),
            )
            for segment in (
                [sorted_records]
                if len(sorted_records) > stretch_records
                else [[record] for record in sorted_records]
            )
        ]
        yield {"key": key, "note": json.dumps({"stretches": segments})}


def _update_group_state(
    fold: StateReducer, chunks: Iterator[pd.DataFrame], group_state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a group's stored states, and emit the previous states of the batch's keys along with any expired states."""
    entries = {
        bytes(key): _StateEntry(*entry)
        for key, *entry in (group_state.get[0] if group_state.exists else ())
    }
    summaries_by_key = (
        {} if group_state.hasTimedOut else _group_summaries_by_key(chunks)
    )
    output_rows = []
    for key, entry in list(entries.items()):
        if (
            key not in summaries_by_key
            and entry.deadline is not None
            and entry.deadline < group_state.getCurrentWatermarkMs()
        ):
            output_rows.append((key, "expired", entry.reached, entry.state, entry.held))
            del entries[key]
    for key, summaries in summaries_by_key.items():
        output_values, new_entry = _update_key_state(
            fold, summaries, entries.pop(key, None)
        )
        # Spark flushes state updates together with output rows, so emit a row even for a new key.
        output_rows.append((key, *output_values))
        if new_entry and new_entry.deadline is not None:
            new_entry = new_entry._replace(
                deadline=max(new_entry.deadline, group_state.getCurrentWatermarkMs())
            )
        if new_entry:
            entries[key] = new_entry

    if entries:
        group_state.update(([(key, *entry) for key, entry in entries.items()],))
    else:
        group_state.remove()
    if deadlines := [
        entry.deadline for entry in entries.values() if entry.deadline is not None
    ]:
        group_state.setTimeoutTimestamp(min(deadlines))
    yield pd.DataFrame(output_rows, columns=list(_OUTPUT_FIELDS), dtype=object)


def _group_summaries_by_key(
    chunks: Iterator[pd.DataFrame],
) -> dict[bytes, list[tuple[dict, str | None]]]:
    """Group summary rows by key as (metadata, record) pairs, keeping only the latest of each key's full records."""
    summaries_by_key = defaultdict(list)
    latest_by_key = {}
    for chunk in chunks:
        for key, metadata, record in zip(
            chunk["key"], map(json.loads, chunk["note"]), chunk["record"]
        ):
            if "position" not in metadata:
                summaries_by_key[key].append((metadata, record))
            elif (
                key not in latest_by_key
                or latest_by_key[key][0]["position"] < metadata["position"]
            ):
                latest_by_key[key] = metadata, record
    for key, latest in latest_by_key.items():
        summaries_by_key[key].append(latest)
    return summaries_by_key


def _update_key_state(
    fold: StateReducer,
    summaries: list[tuple[dict, str | None]],
    known: _StateEntry | None,
) -> tuple[tuple, _StateEntry | None]:
    """Apply a key's amendments and summaries, returning its output values and the entry to store, if any.

    The output values are the key's kind, the position up to which records were late, and its previous state and record.
    """
    late_cutoff, previous_state, buffered_record, _ = known or _StateEntry(
        [], "{}", None, None
    )
    segments, last_record, revision = [], None, -1
    for metadata, record in summaries:
        if "stretches" in metadata:
            segments += metadata["stretches"]
        elif "position" in metadata:
            last_record = record
        elif metadata["reached"] == late_cutoff and metadata["revision"] > revision:
            revision = metadata["revision"]
            previous_state = metadata["state"]
            buffered_record = record

    kind = "known" if known else "new"
    state = json.loads(previous_state)
    max_position = late_cutoff
    for start, end, summary in sorted(segments, key=itemgetter(0)):
        if fold.refuses_late and start <= late_cutoff:
            kind, late_cutoff = "late", max(late_cutoff, end)
        else:
            state = fold.advance(state, summary)
        max_position = max(max_position, end)
    output_values = kind, late_cutoff, previous_state, buffered_record
    if fold.forgets(state):
        return output_values, None
    record_to_buffer = (
        (buffered_record if max_position == late_cutoff else last_record)
        if fold.holds_last(state)
        else None
    )
    return output_values, _StateEntry(
        max_position, json.dumps(state), record_to_buffer, fold.deadline_ms(state)
    )
