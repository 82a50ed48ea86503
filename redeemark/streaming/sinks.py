"""Idempotent streaming sinks: a reprocessed micro-batch takes effect only once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from redeemark.schemas import from_struct_type
from redeemark.sources.keyed import KeyedTable
from redeemark.sources.workspace import new_temp_path

# Process all available data, then stop. Use ``{"processingTime": "1 minute"}`` to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}


class RunningJob(NamedTuple):
    """Started streaming queries and a function that reads their output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the output table. If one fails, the others are stopped."""
        try:
            running = list(self.queries)
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


@dataclass(frozen=True)
class StreamWorkspace:
    """The directory holding a streaming job's tables and checkpoints. Restarting on the same path resumes the job."""

    spark: SparkSession
    path: str
    trigger: Mapping[str, bool | str] = field(
        default_factory=AVAILABLE_NOW_TRIGGER.copy
    )

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None) -> StreamWorkspace:
        """Return a workspace at ``out_dir``, or at a new temporary path if none is given."""
        return cls(spark, out_dir or new_temp_path(spark, "stream"))

    def append(self, df: DataFrame, name: str) -> RunningJob:
        """Append a stream to the Parquet table ``name``. The file sink's metadata log ensures exactly-once writes."""
        path = f"{self.path}/{name}"
        query = self._writer(df, name).format("parquet").start(path)
        return RunningJob(
            [query], lambda: self.spark.read.schema(df.schema).parquet(path)
        )

    def upsert(self, agg_df: DataFrame, name: str, keys: Sequence[str]) -> RunningJob:
        """Upsert each batch's updated rows from a streaming aggregation into the table ``name``."""
        table = KeyedTable(
            self.spark, f"{self.path}/{name}", from_struct_type(agg_df.schema), keys
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has(batch_id):
                # The batch is already written, but it must be fully consumed for the aggregation to commit its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_df, batch_id)

        return RunningJob(
            [
                self._writer(agg_df, name)
                .outputMode("update")
                .foreachBatch(upsert_batch)
                .start()
            ],
            table.read,
        )

    def for_each_batch(
        self, df: DataFrame, name: str, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each batch of a stateless stream and its ID. A restart may rerun the last one."""
        return self._writer(df, name).foreachBatch(process_batch).start()

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        return df.writeStream.trigger(**self.trigger).option(
            "checkpointLocation", f"{self.path}/checkpoints/{name}"
        )
