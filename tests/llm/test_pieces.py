from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gaugeflow.llm import queries
from gaugeflow.llm.pieces import PieceLattice, Vocabulary, decode_pieces, sample_pieces
from gaugeflow.llm.tasks import splitmix64, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose

MODEL_PATH = resolve_tokenizer_path(queries.SENTENCEPIECE_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
VOCABULARY = Vocabulary(Path(MODEL_PATH).read_bytes())
ALPHA = 0.1
LATTICE = PieceLattice(VOCABULARY, ALPHA)


def sample(texts: list[str]) -> pa.Array:
    seeds = splitmix64(np.arange(len(texts), dtype=np.uint64))
    return LATTICE.sample(
        pa.array([text.encode() for text in texts], pa.binary()), seeds
    )


@pytest.mark.parametrize("text", ["water", "né  a", "вода"])
def test_samples_match_exact_path_distribution(text):
    weights = np.exp(ALPHA * VOCABULARY.log_probabilities)
    pieces = {
        VOCABULARY.spellings[i]: (i, w) for i, w in zip(VOCABULARY.piece_ids, weights)
    }

    def find_paths(rest: bytes) -> dict[tuple, float]:
        splits = [
            (pieces[rest[:n]], rest[n:])
            for n in range(len(rest) + 1)
            if rest[:n] in pieces
        ]
        paths = {
            (i, *ids): w * v
            for (i, w), tail in splits
            for ids, v in find_paths(tail).items()
        }
        return paths if rest else {(): 1.0}

    expected = find_paths(b" " + text.encode())
    n_samples = 60_000
    counts = Counter(map(tuple, sample([text] * n_samples).to_pylist()))
    assert len(expected) > 3 and set(counts) <= set(expected)
    for ids, weight in expected.items():
        assert counts[ids] / n_samples == pytest.approx(
            weight / sum(expected.values()), abs=0.008
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from(" ▁aeth") | st.characters(codec="utf-8")), max_size=4
    )
)
def test_text_round_trips_through_vocabulary_and_sentencepiece(texts):
    ids = sample(texts)
    assert VOCABULARY.decode(ids).to_pylist() == texts
    assert [REFERENCE_TOKENIZER.decode(row) for row in ids.to_pylist()] == texts


def test_unbatched_sampling_matches_batched_sampling(monkeypatch):
    texts = [generate_prose(1), "вода né 水位🌊", "=" * 200, " " * 200]
    batched_ids = sample(texts)
    monkeypatch.setattr("gaugeflow.llm.pieces._LONGEST_IN_STEP", 0)
    assert sample(texts) == batched_ids


def test_query_is_lossless(spark, medium_dir, sample_texts):
    actual = collect_by_id(
        queries.sampled_segmentations(spark, medium_dir), "ids", "n_pieces", "lossless"
    )
    assert {
        doc_id: REFERENCE_TOKENIZER.decode(ids)
        for doc_id, (ids, _, _) in actual.items()
    } == sample_texts
    assert all(
        lossless and count == len(ids) for ids, count, lossless in actual.values()
    )


def test_edge_case_texts_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, words=100_000)]
    sampled = sample_pieces(documents(spark, enumerate(texts)), MODEL_PATH, verify=True)
    actual = collect_by_id(decode_pieces(sampled, MODEL_PATH), "decoded", "lossless")
    assert actual == {doc_id: (text, True) for doc_id, text in enumerate(texts)}


def test_sampling_is_determined_by_key_and_seed(spark):
    docs = documents(
        spark, [(doc_id, generate_prose(1)) for doc_id in (None, *range(9))]
    )
    baseline = collect_by_id(sample_pieces(docs, MODEL_PATH), "ids")
    assert (
        collect_by_id(sample_pieces(docs.repartition(2), MODEL_PATH), "ids") == baseline
    )
    reseeded = collect_by_id(sample_pieces(docs, MODEL_PATH, seed=1), "ids")
    assert len({tuple(ids) for ids in (*baseline.values(), *reseeded.values())}) == 20


def test_decode_handles_control_tokens_invalid_ids_and_invalid_utf8():
    rows = pa.array(
        [[1, 2], [None, -5, 10**6], [VOCABULARY.byte_ids[0xFF]]], pa.list_(pa.int32())
    )
    assert VOCABULARY.decode(rows).to_pylist() == ["", "\ufffd" * 3, "\ufffd"]
