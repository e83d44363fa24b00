"""The current readings table, maintained by both batch merges and streaming jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.dates import format_month
from gaugeflow.operators.ordering import greatest_per_group, repartition_and_aggregate
from gaugeflow.operators.revisions import (
    VERSION_ORDER,
    mark_as_inserted,
    merge_readings,
)
from gaugeflow.schemas import READING_COLUMNS, READING_KEY, SERIES_ID
from gaugeflow.sources.stored import StoredTable


class ReadingsTable(StoredTable):
    """A table with one row per series and day, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, format_month("day"), sorted_by=READING_KEY)

    def upsert(
        self,
        versions: DataFrame,
        tie_breakers: Sequence[str] = (),
        progress: int | None = None,
    ) -> None:
        """Upsert `reading_versions`, reading and rewriting only the affected month partitions."""
        next_version = self.version + 1
        if not self.exists():
            projected_df = versions.select(*READING_COLUMNS, *tie_breakers)
            order_cols = [*VERSION_ORDER, *tie_breakers]
            deduplicate = partial(
                greatest_per_group, keys=READING_KEY, order=order_cols
            )
            latest_df = repartition_and_aggregate(
                projected_df, [SERIES_ID], deduplicate
            )
            self.replace(mark_as_inserted(latest_df, next_version), progress=progress)
            return
        months = self.parts_of(versions)
        merged_df = merge_readings(
            self.read(months), versions, next_version, tie_breakers
        )
        self.replace(merged_df, months, progress)

    def with_last_actions(self) -> DataFrame:
        """Return all readings with the latest merge's action: 'inserted', 'updated' or 'kept'."""
        action = F.expr(f"if(changed_in = {self.version}, action, 'kept') AS action")
        return self.read().select(*READING_COLUMNS, action)
