"""Read and write GeoJSON feature collections held in HTTP response logs or files.

A response is usable if its status is 200 and its entire body is a single valid JSON object. Bodies
are parsed defensively: a field of the wrong type becomes null without affecting other fields.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.documents import (
    restore_numbers_sql,
    parse_object_array,
    quote_json_numbers,
    parse_json_object,
)
from gaugeflow.functions.evaluation import pushdown_barrier
from gaugeflow.operators.ordering import SkewSafeWindow
from gaugeflow.schemas import (
    OBSERVATION_COLUMNS,
    SITE_PROPERTIES,
    TABLE_SCHEMAS,
    build_ddl,
)
from gaugeflow.sources.folders import Folder

# Data types for feature properties. Non-string scalars are read as their JSON text.
OBSERVATION_PROPERTIES_TYPE = (
    f"struct<{build_ddl(OBSERVATION_COLUMNS, qualifier='variant')}>"
)
SITE_PROPERTIES_TYPE = f"struct<{build_ddl(SITE_PROPERTIES)}>"
CODE_PROPERTIES_TYPE = (
    f"struct<{build_ddl(['id', 'parameter_name', 'statistic_description'])}>"
)
VARIANT_PROPERTIES_TYPE = "variant"

# JSON key added to each stored body to hold the other columns of its response log row.
LOG_METADATA_KEY = "download"

_LINK_SCHEMA = "rel string, href string"
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _parse_collection(json_col: Column, properties_type: str | None) -> Column:
    """Parse `features` and `links` from a JSON object, returning null for any other input."""
    feature_schema = "id string" + (
        f", properties {properties_type}" if properties_type else ""
    )
    if properties_type not in (None, VARIANT_PROPERTIES_TYPE):
        json_col = quote_json_numbers(json_col)
    parsed = parse_json_object(
        json_col,
        f"features array<struct<{feature_schema}>>, links array<struct<{_LINK_SCHEMA}>>",
    )
    # The slower element-by-element fallback runs only for bodies that don't match the schema.
    fallback = F.struct(
        parse_object_array(json_col, "features", feature_schema).alias("features"),
        parse_object_array(json_col, "links", _LINK_SCHEMA).alias("links"),
    )
    return F.coalesce(parsed, F.when(_is_json_object(json_col), fallback))


def _is_json_object(json_col: Column) -> Column:
    return parse_json_object(json_col, "type string").isNotNull()


def _successful_body() -> Column:
    return F.expr("if(http_status = 200, body, NULL)")


def mark_usable(responses: DataFrame) -> DataFrame:
    """Add a `usable` column to a response log, unless the source already provides one."""
    if "usable" in responses.columns:
        return responses
    return responses.withColumn(
        "usable", pushdown_barrier(_is_json_object(_successful_body()))
    )


def parse_responses(
    responses: DataFrame, properties_type: str | None = None
) -> DataFrame:
    """Add `usable`, `features` and `links` to a response log. Only unusable rows keep their body.

    If `properties_type` is omitted, properties are not parsed, which is sufficient for counting.
    """
    parsed_df = responses.withColumn(
        "parsed",
        pushdown_barrier(_parse_collection(_successful_body(), properties_type)),
    )
    return parsed_df.selectExpr(
        *responses.drop("body", "usable").columns,
        "if(parsed IS NULL, body, NULL) AS body",
        "parsed IS NOT NULL AS usable",
        "parsed.features",
        "parsed.links",
    )


def parse_with_all_properties(responses: DataFrame, properties_type: str) -> DataFrame:
    """Like `parse_responses`, but add a `sent` variant property holding all source properties."""
    variant_features = _parse_collection(_successful_body(), VARIANT_PROPERTIES_TYPE)[
        "features"
    ]
    parsed_df = parse_responses(
        responses.withColumn("untyped", variant_features), properties_type
    )
    merged_features = F.zip_with(
        "features",
        "untyped",
        lambda typed, raw: typed.withField("properties.sent", raw.properties),
    )
    return parsed_df.withColumn("features", merged_features).drop("untyped")


def unusable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the log rows rejected by `parse_responses`, in their original form."""
    return parsed_df.filter("NOT usable").drop("usable", "features", "links")


def read_collection_files(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON files as a response log, numbered in file name order.

    The path may be a file, folder or glob. Each file holds one collection, compact or indented.
    The read fails if a file is not a valid JSON object. The files are not splittable, so each must
    fit in a single task.
    """
    files_df = spark.read.format("binaryFile").load(path)
    positions_df = SkewSafeWindow([], ["path"]).apply(files_df.select("path"))
    json_col = F.col("content").cast("string")
    parse_error = F.raise_error(F.concat(F.lit("Not a JSON object: "), "path"))
    return files_df.join(positions_df, "path").select(
        F.expr("position AS response_id"),
        F.expr("position AS batch_no"),
        F.expr("200 AS http_status"),
        F.when(_is_json_object(json_col), json_col)
        .otherwise(parse_error)
        .alias("body"),
    )


def explode_features(parsed_df: DataFrame, *source_cols: str) -> DataFrame:
    """Return one row per feature: `source_cols`, `feature_index`, `feature_id` and `properties`."""
    features = parsed_df.selectExpr(
        *source_cols, "posexplode(features) AS (feature_index, feature)"
    )
    return features.selectExpr(
        *source_cols, "feature_index", "feature.id AS feature_id", "feature.properties"
    )


def observation_rows(parsed_df: DataFrame, *source_cols: str) -> DataFrame:
    """Flatten features parsed as `OBSERVATION_PROPERTIES_TYPE` to the raw observations schema."""
    is_string_array = "schema_of_variant(qualifier) IN ('ARRAY<STRING>', 'ARRAY<VOID>')"
    exprs = {
        name: restore_numbers_sql(f"properties.{name}") for name in OBSERVATION_COLUMNS
    }
    exprs["qualifier"] = (
        f"if({is_string_array}, cast(qualifier AS array<string>), NULL)"
    )
    features = explode_features(parsed_df, *source_cols).select("*", "properties.*")
    output_cols = features.drop("feature_id", "properties").columns
    return features.selectExpr(
        *(f"{exprs.get(name, name)} AS {name}" for name in output_cols)
    )


def extract_sites(parsed_df: DataFrame) -> DataFrame:
    """Flatten features parsed as `SITE_PROPERTIES_TYPE` to the stored site list's columns.

    `list_position` is a struct of response ID and feature index, which sorts in list order.
    """
    sites_df = explode_features(parsed_df, "response_id").selectExpr(
        "struct(response_id, feature_index) AS list_position",
        f"{restore_numbers_sql('feature_id')} AS feature_id",
        *_text_property_exprs(*SITE_PROPERTIES),
    )
    return sites_df.withColumn(
        "drainage_area", F.expr("try_cast(drainage_area AS double)")
    )


def extract_codes(parsed_df: DataFrame, label_col: str) -> DataFrame:
    """Extract `id` and `label_col` from features parsed as `CODE_PROPERTIES_TYPE`."""
    return explode_features(parsed_df).selectExpr(
        *_text_property_exprs("id", label_col)
    )


def _text_property_exprs(*names: str) -> list[str]:
    return [f"{restore_numbers_sql(f'properties.{name}')} AS {name}" for name in names]


def write_responses(responses: DataFrame, path: str, compress: bool = False) -> bool:
    """Write a response log as JSON Lines to a new folder and return whether any row was usable.

    In the `kind=collection` partition, each line is a usable body as received, so any GeoJSON
    tool can read it and Spark can split the files. All other responses go to `kind=rejected`.
    Every line starts with `LOG_METADATA_KEY`. If `compress` is set, each task's file is gzipped.
    """
    metadata = F.to_json(
        F.struct(*responses.drop("body", "usable").columns, "usable"),
        _TIMESTAMP_OPTIONS,
    )
    # In valid JSON, unescaped line breaks can only be whitespace, so they are safe to strip.
    body_fields = F.expr(
        r"replace(replace(substring(body, instr(body, '{') + 1), '\n'), '\r')"
    )
    usable_payload = F.concat(
        F.when(F.col("body").rlike(r"^\s*\{\s*\}"), "").otherwise(","), body_fields
    )
    escaped_body = F.to_json(F.struct("body"), {"ignoreNullFields": "false"})
    rejected_payload = F.overlay(escaped_body, F.lit(","), 1)
    payload = F.when(F.col("usable"), usable_payload).otherwise(rejected_payload)
    lines_df = mark_usable(responses).select(
        F.expr("if(usable, 'collection', 'rejected') AS kind"),
        F.concat(F.lit(f'{{"{LOG_METADATA_KEY}":'), metadata, payload).alias("line"),
    )
    codec = "gzip" if compress else None
    lines_df.write.mode("append").partitionBy("kind").text(path, compression=codec)
    return Folder(responses.sparkSession, path).exists("kind=collection")


def read_stored_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_responses` back as a response log. Missing columns are null.

    Each row also includes its `file_name`. Filtering on that column prunes all other files.
    """
    metadata = F.from_json(
        F.expr("concat(substring_index(value, '}', 1), '}}')"),
        f"{LOG_METADATA_KEY} struct<{TABLE_SCHEMAS['daily_responses']}, usable boolean>",
    )
    return (
        spark.read.text(path, recursiveFileLookup=True)
        .select(
            "value",
            "_metadata.file_name",
            F.inline(F.array(metadata[LOG_METADATA_KEY])),
        )
        .withColumn(
            "body", F.expr("if(usable, value, get_json_object(value, '$.body'))")
        )
        .drop("value", "usable")
    )


def write_manifests(manifests: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with one JSON line per download run and read the manifests back."""
    manifests.write.mode("overwrite").options(**_TIMESTAMP_OPTIONS).json(path)
    reader = manifests.sparkSession.read.options(**_TIMESTAMP_OPTIONS, mode="FAILFAST")
    return reader.json(path, manifests.schema)
