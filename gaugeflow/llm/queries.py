"""Queries that run each operator on its table in a data directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm import chat
from gaugeflow.llm.exact_dedup import find_exact_duplicates
from gaugeflow.llm.html_text import extract_main_text
from gaugeflow.llm.line_dedup import drop_repeated_lines
from gaugeflow.llm.packing import pack_documents
from gaugeflow.llm.pieces import sample_pieces
from gaugeflow.llm.quality import classify_quality
from gaugeflow.llm.search import VectorIndex, is_valid_vector
from gaugeflow.llm.simhash import SimHash
from gaugeflow.llm.tasks import resolve_tokenizer_path
from gaugeflow.llm.token_counts import count_tokens

# Tokenizer vocabulary files.
BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

NEAR_DEDUP_SIMHASH = SimHash(shingle_words=4, max_distance=4)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the quality filter."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return classify_quality(docs).select("doc_id", "quality_score", "kept")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each id divisible by 20.

    Embeddings are quantised to integer units of 1/64, and self-matches are excluded.
    """
    quantised = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = (
        read_corpus_table(spark, data_dir, "embeddings")
        .filter(is_valid_vector(F.col("embedding")))
        .select("vec_id", quantised.alias("embedding"))
    )
    queries = vectors.filter("vec_id % 20 = 0")
    matches = VectorIndex.build(vectors).top_k(queries, k=20, exclude_own_id=True)
    return matches.withColumnRenamed("match_id", "vec_id")


def formatted_conversations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each conversation's token ids, loss mask and rendered text."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return chat.format_conversations(
        turns, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )


def audit_chat_format(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, decode their token ids, and return counts and digests for each."""
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    formatted = chat.format_conversations(turns, tokenizer_path)
    return chat.conversation_digests(
        chat.decode_conversations(formatted, tokenizer_path)
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `limit` tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    ).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's sampled piece ids and whether they decode to the original text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    return sample_pieces(docs, model_path, verify=True).selectExpr(
        "doc_id", "ids", "bigint(coalesce(array_size(ids), 0)) AS n_pieces", "lossless"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines within one character edit (one word edit for long lines) of an earlier line."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, max_edits=1, max_word_edits=1)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in a 4096-token sequence, with a checksum instead of its ids."""
    tokenizer_path = resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    return pack_documents(
        docs, tokenizer_path, sequence_tokens=4096, end_id=1
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan for all documents."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return NEAR_DEDUP_SIMHASH.groups(read_corpus_table(spark, data_dir, "documents"))
