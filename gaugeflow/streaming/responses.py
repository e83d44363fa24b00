"""Streaming jobs over raw HTTP responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.dates import format_month
from gaugeflow.operators.cleaning import cast_observations
from gaugeflow.schemas import LOOKUP_KEYS, SERIES_ID
from gaugeflow.sources import geojson
from gaugeflow.sources.stored import StoredTable
from gaugeflow.streaming.feed import StreamingJob, cached

RECORD_COLUMNS = ("id", SERIES_ID, *LOOKUP_KEYS, "time", "value", "last_modified")


def build_records_stream(responses: DataFrame, folder: str) -> StreamingJob:
    """Deduplicate records by id, keeping the first delivery and a delivery count.

    Both are held in streaming state keyed by id, so a batch looks up only its own ids. A record
    may be redelivered with a different event time, so the state also tracks every month it has
    appeared in, and only those month partitions are rewritten.
    """
    records_table = StoredTable(
        responses.sparkSession, f"{folder}/records", format_month("time")
    )
    parsed_df = geojson.parse_responses(responses, geojson.OBSERVATION_PROPERTIES_TYPE)
    features = geojson.observation_rows(parsed_df, "response_id").filter(
        "id IS NOT NULL"
    )
    delivery = F.struct("first_response_id", "feature_index", *RECORD_COLUMNS[1:])
    deduplicated_df = (
        cast_observations(features)
        .withColumnRenamed("response_id", "first_response_id")
        .groupBy("id")
        .agg(
            F.min(delivery).alias("first"),
            F.expr("count(*) AS deliveries"),
            F.collect_set(format_month("time")).alias("months"),
        )
        .select("id", "first.*", "deliveries", "months")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not records_table.exists():
            records_table.replace(batch_df.drop("months"), progress=batch_id)
            return
        with cached(batch_df):
            months = [
                row[0]
                for row in batch_df.select(F.explode("months")).distinct().collect()
            ]
            unchanged_df = records_table.read(months).join(batch_df, "id", "left_anti")
            records_table.replace(
                unchanged_df.unionByName(batch_df.drop("months")), months, batch_id
            )

    return StreamingJob(
        deduplicated_df,
        upsert_batch,
        records_table,
        f"{folder}/records_checkpoint",
        "update",
    )


def build_rejects_stream(responses: DataFrame, folder: str) -> StreamingJob:
    """Quarantine unusable responses and features with no id, which `build_records_stream` skips."""
    unusable_table = StoredTable(responses.sparkSession, f"{folder}/unusable_responses")
    missing_id_table = StoredTable(
        responses.sparkSession, f"{folder}/features_without_id"
    )
    rejects = (
        geojson.parse_responses(responses, geojson.OBSERVATION_PROPERTIES_TYPE)
        .withColumn(
            "nameless", F.expr("exists(features, f -> f.properties.id IS NULL)")
        )
        .filter("NOT usable OR nameless")
        .drop("nameless")
    )

    def quarantine_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if not unusable_table.has_reached(batch_id):
                unusable_table.append(geojson.unusable_responses(batch_df), batch_id)
            features = geojson.observation_rows(batch_df, "response_id")
            missing_id_table.append(features.filter("id IS NULL"), batch_id)

    return StreamingJob(
        rejects, quarantine_batch, missing_id_table, f"{folder}/rejects_checkpoint"
    )
