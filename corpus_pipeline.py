"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last only filter rows and preserve the schema. The first stage drops null and blank
texts, and the second drops duplicate rows. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.llm.exact_dedup import drop_exact_duplicates
from gaugeflow.llm.quality import drop_low_quality
from gaugeflow.llm.queries import (
    NEAR_DEDUP_SIMHASH,
    build_packing_plan,
    read_corpus_table,
)
from gaugeflow.session import build_session
from gaugeflow.sources.folders import ScratchSpace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return drop_low_quality(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keeps the smallest id and treats null as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash cluster. Texts with no words share a cluster."""
    return NEAR_DEDUP_SIMHASH.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a sequence. A null or empty text is a single EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet.

    A stage's intermediate files are released as soon as the next stage has written its output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        docs = scratch.replace(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder with the table `documents`")
    parser.add_argument("output", help="a new folder for the packing plan")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
