from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaugeflow.llm import queries
from gaugeflow.llm.__main__ import main
from gaugeflow.llm.line_dedup import drop_repeated_lines
from gaugeflow.llm.pieces import sample_pieces
from gaugeflow.llm.quality import classify_quality
from gaugeflow.llm.tasks import resolve_tokenizer_path
from gaugeflow.llm.token_counts import count_tokens
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import documents, generate_prose

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "id key digest Winner place document _other_document_ stay lines drawn votes a.b".split()

COLUMN_ADDING_STAGES = {
    "quality": classify_quality,
    "counts": partial(
        count_tokens, tokenizer_path=resolve_tokenizer_path(queries.BYTE_BPE_FILE)
    ),
    "pieces": partial(
        sample_pieces, model_path=resolve_tokenizer_path(queries.SENTENCEPIECE_FILE)
    ),
    "lines": drop_repeated_lines,
}


def with_conflicting_columns(docs):
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    long_text = generate_prose(99, words=3_000)
    clean = [*((n, generate_prose(n)) for n in range(40)), (40, long_text)]
    near_dups = [(50, f"{long_text} More")]
    exact_dups = [
        (60, generate_prose(1).replace(" ", "\n")),
        (61, generate_prose(2)),
        clean[3],
    ]
    # Synthetic low-quality documents.
    low_quality = [
        (70, None),
        (71, " "),
        (72, "BUY!!! NOW!!! " * 80),
        (73, "$$$ | ### | " * 90),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean + near_dups + exact_dups + low_quality)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    for (name, stage), remaining_dups in zip(
        corpus_pipeline.STAGES, [near_dups + exact_dups, near_dups, []]
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_dtypes = docs.dtypes
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_dtypes
        assert_rows(
            docs,
            [
                (*row, *["mine"] * len(CONFLICTING_COLUMNS))
                for row in clean + remaining_dups
            ],
        )
    assert_rows(
        corpus_pipeline.run(spark, str(tmp_path)),
        collect_rows(queries.build_packing_plan(docs)),
    )


@pytest.mark.parametrize("name", COLUMN_ADDING_STAGES)
def test_extra_columns_and_duplicate_rows_pass_through(spark, name):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a text"), (1, "a text"), (None, None)])
    )
    docs = docs.withColumns({"kept": F.lit(0), "n_tokens": F.lit(0), "ids": F.lit(0)})
    result = COLUMN_ADDING_STAGES[name](docs)
    assert len(set(result.columns)) == len(result.columns)
    n_passthrough = 2 + len(CONFLICTING_COLUMNS)
    assert_rows(
        [row[:n_passthrough] for row in collect_rows(result)],
        [row[:n_passthrough] for row in collect_rows(docs)],
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.document_quality,
        queries.token_counts,
        queries.exact_duplicate_groups,
        queries.sampled_segmentations,
        queries.documents_without_repeated_lines,
        queries.near_duplicate_groups,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert query(spark, str(tmp_path)).isEmpty()


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["formatted_conversations", small_dir, str(tmp_path / "chats")])
    saved = spark.read.parquet(str(tmp_path / "chats")).filter(
        "size(input_ids) = size(loss_mask)"
    )
    turns = queries.read_corpus_table(spark, small_dir, "conversations")
    assert_rows(
        saved.select("conv_id"), collect_rows(turns.select("conv_id").distinct())
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_quality,
        queries.page_texts,
        queries.sampled_segmentations,
        queries.token_counts,
    ],
)
def test_row_wise_queries_use_one_arrow_udf_and_no_shuffle(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1 and "pythonUDF1" not in plan
