"""Shared streaming components: the file source, exactly-once commits and incremental tables."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.errors import StarsiftError
from starsift.jobs.reporting import log
from starsift.schemas import Schema, to_ddl
from starsift.session import temporary_conf_defaults
from starsift.sources.filesystem import Location
from starsift.sources.formats import READ_OPTIONS
from starsift.sources.scratch import scratch_scope
from starsift.sources.snapshots import Snapshot
from starsift.sources.tables import detect_format

# A backlog is processed in micro-batches of at most this many files.
MAX_FILES_PER_BATCH = 10_000

# State grows with the stream, so store it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


def stream_files(
    spark: SparkSession,
    landing_path: str,
    schema: Schema,
    max_files: int | None,
    file_format: str | None,
) -> DataFrame:
    """Read a directory or a single file as a stream, regardless of file age."""
    file_format = file_format or detect_format(spark, landing_path)
    if Location(spark, landing_path).is_file():
        # The file source requires a directory or glob, so build a glob matching only this file.
        parent_dir, separator, file_name = landing_path.rpartition("/")
        landing_path = f"{parent_dir}{separator}{{{file_name}}}"
    options = {**READ_OPTIONS[file_format], "maxFileAge": "36500d"}
    if max_files:
        options["maxFilesPerTrigger"] = max_files
    return (
        spark.readStream.format(file_format)
        .schema(to_ddl(schema))
        .options(**options)
        .load(landing_path)
    )


@dataclass(frozen=True)
class IncrementalTable:
    """A stored table to which each micro-batch appends only its own rows.

    ``merge`` combines rows from different micro-batches, e.g. by keeping the latest per key or
    summing counts. It is applied on read and during compaction, which merges every ``fold_every``
    directories of the same tier into one. Each row is rewritten a logarithmic number of times, so
    the cost of a micro-batch scales with its own size rather than the table's.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    fold_every: int = 8

    def add(self, snapshot: Snapshot, df: DataFrame) -> None:
        """Append a micro-batch and run any compactions that are due."""
        snapshot.append(self.name, df)
        counter_key = f"{self.name}_appends"
        append_count = snapshot.notes[counter_key] = (
            snapshot.notes.get(counter_key, 0) + 1
        )
        while append_count % self.fold_every == 0:
            compacted_df = self.merge(snapshot.read(self.name, newest=self.fold_every))
            snapshot.append(
                self.name, compacted_df.hint("rebalance"), superseding=self.fold_every
            )
            append_count //= self.fold_every

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the merged table. Assumes rows within each micro-batch are already merged."""
        df = snapshot.read(self.name)
        return self.merge(df) if len(snapshot.paths(self.name)) > 1 else df


class StreamJob(ABC):
    """Base class for jobs that update the tables at ``location`` from a landing directory.

    Each micro-batch is published together with its batch ID. Replayed batches are detected by
    that ID, so a restart neither loses nor duplicates rows.
    """

    input_schema: Schema
    output_mode = "append"

    # Whether a backlog of files may be split across multiple micro-batches.
    splits_backlog = True

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def apply(self, snapshot: Snapshot, batch_df: DataFrame) -> None:
        """Write one micro-batch of prepared rows to ``snapshot``, without publishing it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's table as of the last published micro-batch."""

    def current(self) -> Snapshot:
        return Snapshot(self.spark, self.location)

    def start(
        self,
        landing_path: str,
        interval: str | None = None,
        max_files: int = MAX_FILES_PER_BATCH,
        file_format: str | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute', or else ``availableNow``.

        ``file_format`` is required only if there are no files to detect it from yet.
        """
        max_files = max_files if self.splits_backlog else None
        stream_df = stream_files(
            self.spark, landing_path, self.input_schema, max_files, file_format
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/_checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._commit)
        )
        with _query_start_lock, temporary_conf_defaults(self.spark, _STATE_SETTINGS):
            return writer.start()

    def catch_up(
        self, landing_path: str, max_files: int = MAX_FILES_PER_BATCH
    ) -> DataFrame:
        """Process every file that has arrived since the last run, and return :meth:`result`."""
        self.start(landing_path, max_files=max_files).awaitTermination()
        return self.result()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self.current()
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if snapshot.notes.setdefault("stream_id", query_id) != query_id:
            raise StarsiftError(
                f"{self.location} was written under another stream checkpoint."
            )
        if batch_id <= snapshot.notes.get("micro_batch", -1):
            # This batch is already committed, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        snapshot.notes["micro_batch"] = batch_id
        with scratch_scope(self.spark):
            self.apply(snapshot, batch_df)
        snapshot.publish()
        log.info("Published micro-batch %d to %s", batch_id, self.location)


def deduplicate_records(records_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``feed_seq`` and ``columns`` from store feed records and deduplicate on ``feed_seq``.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated key would skew one
    task. Each task therefore deduplicates its own Arrow batches before the shuffle.
    """
    df = records_df.select("feed_seq", *columns)
    return df.mapInArrow(_deduplicate_arrow_batches, df.schema).dropDuplicates(
        ["feed_seq"]
    )


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch["feed_seq"].unique(), batch["feed_seq"]))
