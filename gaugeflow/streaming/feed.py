"""Streaming job that updates a stored table, applying each micro-batch exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.session import session_settings
from gaugeflow.sources.folders import Folder
from gaugeflow.sources.stored import StoredTable

# State never expires, so it must be stored on disk and checkpointed incrementally.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingJob:
    """A streaming query that writes micro-batches to a stored table idempotently.

    Structured Streaming replays a batch if the query stopped before committing it, so `apply`
    must commit to `table` last, with the batch ID as the table's progress. Batches already
    committed to the table are then skipped.
    """

    rows: DataFrame
    apply: Callable[[DataFrame, int], None]
    table: StoredTable
    checkpoint: str
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Start the query, with an optional trigger such as `processingTime="10 minutes"`."""
        self._require_matching_checkpoint()
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._apply_once
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with session_settings(self.rows.sparkSession, _STATE_SETTINGS):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the table."""
        self.start(availableNow=True).awaitTermination()
        if not self.table.exists():
            empty_df = self.rows.sparkSession.read.schema(self.rows.schema).parquet()
            self.apply(empty_df, self.table.progress)
        return self.table.read()

    def _require_matching_checkpoint(self) -> None:
        """Raise if only one of the table and checkpoint exists, as that silently skips batches."""
        checkpoint = Folder(self.rows.sparkSession, self.checkpoint)
        if self.table.has_reached(0):
            is_consistent = checkpoint.names("offsets")
        else:
            is_consistent = not any(
                name.isdigit() for name in checkpoint.names("commits")
            )
        if not is_consistent:
            raise ValueError(
                f"The checkpoint {self.checkpoint} and its table don't belong together."
                " Restore the missing one, or start again in a new folder."
            )

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_reached(batch_id):
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        # Streaming disables adaptive query execution, but the batch's joins need it to handle skew.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            self.apply(batch_df, batch_id)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block so a micro-batch can reuse it."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
