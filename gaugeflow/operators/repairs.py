"""Repair quarantined observations. Only columns that failed validation are modified."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.parsing import to_iso_date
from gaugeflow.operators.cleaning import Lookups
from gaugeflow.operators.joins import join_on
from gaugeflow.operators.validation import with_faults
from gaugeflow.schemas import SITE_ID

_CODE_DIGITS = 5


def repair(quarantined_df: DataFrame, lookups: Lookups, date_format: str) -> DataFrame:
    """Repair and revalidate rows from `with_faults`, adding `remaining_reasons` and `released`.

    Dates in `date_format`, such as MM/DD/YYYY, are converted to ISO format. Codes are zero-padded
    and site ids have case and whitespace corrected, provided that exactly one lookup id matches.
    """
    iso_date = F.when(_has_fault("bad_time"), to_iso_date(F.col("time"), date_format))
    repaired_df = quarantined_df.withColumn("time", F.coalesce(iso_date, "time"))
    for column, reason, lookup_df, source_key_func, lookup_key_func in (
        (SITE_ID, "unknown_site", lookups.sites, _normalize_key, _normalize_key),
        ("parameter_code", "unknown_parameter", lookups.parameters, _zero_pad, F.col),
        ("statistic_id", "unknown_statistic", lookups.statistics, _zero_pad, F.col),
    ):
        unambiguous_id = F.expr("if(min(id) = max(id), min(id), NULL) AS listed")
        lookup_ids_df = (
            lookup_df.filter("id <> ''")
            .groupBy(lookup_key_func("id").alias("guess"))
            .agg(unambiguous_id)
        )
        keyed_df = repaired_df.withColumn(
            "guess", F.when(_has_fault(reason), source_key_func(column))
        )
        joined_df = join_on(keyed_df, lookup_ids_df, ["guess"], "left")
        repaired_df = joined_df.withColumn(column, F.coalesce("listed", column)).drop(
            "guess", "listed"
        )

    revalidated_df = with_faults(
        repaired_df.withColumnRenamed("reasons", "earlier"), lookups
    )
    return revalidated_df.selectExpr(
        *quarantined_df.drop("reasons").columns,
        "earlier AS reasons",
        "nullif(reasons, '') AS remaining_reasons",
        "reasons = '' AS released",
    )


def _has_fault(reason: str) -> Column:
    return F.find_in_set(F.lit(reason), "reasons") > 0


def _normalize_key(name: str) -> Column:
    return F.translate(F.trim(name), string.ascii_lowercase, string.ascii_uppercase)


def _zero_pad(name: str) -> Column:
    needs_padding = F.col(name).rlike(rf"^[0-9]{{1,{_CODE_DIGITS - 1}}}\z")
    return F.when(needs_padding, F.lpad(name, _CODE_DIGITS, "0"))
