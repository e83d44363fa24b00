"""Sample SentencePiece segmentations and decode them losslessly.

The possible segmentations of a text form a lattice. A forward pass sums the weights of the paths
ending at each byte, and a backward pass samples pieces from those sums, so a path's probability
is proportional to the product of its piece weights (Kudo, "Subword Regularization", 2018). Each
random draw depends only on the seed, the row key and the byte offset, so results are unaffected
by partitioning and task retries.

Texts are not normalised, and out-of-vocabulary characters fall back to bytes, so decoding restores
any text exactly. Null text yields null ids and empty text yields an empty list. Rows with the same
key and text get the same ids, including when the key is null. Empty input produces empty output.
Texts are never truncated. Output columns overwrite input columns of the same name.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gaugeflow.llm.columns import unique_column_name
from gaugeflow.llm.tasks import (
    batch_ranges_by_size,
    each_value,
    load_per_worker,
    lengths_to_offsets,
    splitmix64,
)

# SentencePiece's symbol for a space.
_SPACE_MARKER = "\u2581"

# Small enough that byte fallback is sampled only where no piece matches.
_BYTE_WEIGHT = 1e-30

_DEAD, _ROOT = 0, 1
_BYTES_PER_BATCH = 1 << 18

# Maximum span length for vectorised sampling. A longer span, such as a run of one character,
# would leave the loop iterating over single-column arrays.
_LONGEST_IN_STEP = 256


def sample_pieces(
    docs: DataFrame,
    model_path: str,
    alpha: float = 0.5,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add an `ids` column with one sampled segmentation of each full text, without a shuffle.

    A piece's weight is its probability raised to `alpha`: at 0 all segmentations are equally
    likely, while values near 1 favour fewer, more common pieces. Use a different `seed` per epoch.
    `model_path` must be a SentencePiece model with byte fallback. If `verify` is set, each sample
    is also decoded, and a `lossless` column indicates whether it matches the original text.
    """
    if not 0 <= alpha <= 1:
        raise ValueError("alpha must be from 0 to 1")
    get_lattice = load_per_worker(
        docs.sparkSession,
        model_path,
        lambda model: PieceLattice(Vocabulary(model), alpha),
    )

    @F.arrow_udf("ids array<int>, lossless boolean")
    def sample_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        """Yield sampled ids in much smaller batches, since ids use more memory than their texts."""
        for texts, seeds in batches:
            sizes = pc.binary_length(texts).fill_null(0).to_numpy()
            for start, stop in batch_ranges_by_size(sizes, _BYTES_PER_BATCH):
                chunk = texts[start:stop]
                chunk_seeds = seeds[start:stop].to_numpy().view(np.uint64)
                ids = get_lattice().sample(chunk.cast(pa.binary()), chunk_seeds)
                decoded = get_lattice().vocabulary.decode(ids) if verify else chunk
                both_null = pc.and_(decoded.is_null(), chunk.is_null())
                lossless = pc.coalesce(pc.equal(decoded, chunk), both_null)
                yield pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    temp_column = unique_column_name(docs, "drawn")
    fields = ["ids", "lossless"] if verify else ["ids"]
    text = F.col(text_column).cast("string")
    row_seed = F.xxhash64(key_column, F.lit(seed))
    return (
        docs.withColumn(temp_column, sample_udf(text, row_seed))
        .withColumns({name: F.col(temp_column)[name] for name in fields})
        .drop(temp_column)
    )


def decode_pieces(
    df: DataFrame,
    model_path: str,
    ids_column: str = "ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Add a column with the text decoded from the piece ids.

    A null list decodes to null, and control ids are skipped. Null or unknown ids within a list
    and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_vocabulary = load_per_worker(df.sparkSession, model_path, Vocabulary)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return get_vocabulary().decode(ids)

    return df.withColumn(text_column, decode_udf(ids_column))


class Vocabulary:
    """The id-to-bytes mapping of a model and the log-probabilities of its regular pieces."""

    def __init__(self, content: bytes):
        model = SentencePieceProcessor(model_proto=content)
        ids = range(model.get_piece_size())
        self.byte_ids = [i for i in ids if model.is_byte(i)]
        if len(self.byte_ids) != 256:
            raise ValueError("Lossless pieces need a model with byte fallback")
        self.spellings = [_piece_to_bytes(model, i) for i in ids]
        self._lookup = pa.array([*self.spellings, "\ufffd".encode()], pa.binary())
        # Most models prepend a space so that the first word is tokenized like any other.
        self.prefix = (
            b" " if self.spellings[model.encode("a")[0]].startswith(b" ") else b""
        )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.piece_ids = [
            i for i in ids if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in self.piece_ids])
        if (scores == np.rint(scores)).all():
            # BPE models store ranks as scores, so estimate probabilities using Zipf's law.
            frequencies = 1 / (np.array(self.piece_ids) + 1)
            scores = np.log(frequencies / frequencies.sum())
        self.log_probabilities = scores

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        texts = []
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        for start, stop in batch_ranges_by_size(lengths, _BYTES_PER_BATCH):
            chunk = id_lists[start:stop]
            ids = chunk.flatten().fill_null(-1).to_numpy()
            indices = np.where(
                (ids >= 0) & (ids < len(self.spellings)), ids, len(self.spellings)
            )
            offsets = lengths_to_offsets(lengths[start:stop])
            pieces = pa.ListArray.from_arrays(
                offsets, self._lookup.take(indices), mask=chunk.is_null()
            )
            texts += [
                text and text.removeprefix(self.prefix).decode(errors="replace")
                for text in pc.binary_join(pieces, b"").to_pylist()
            ]
        return pa.array(texts, pa.string())


class PieceLattice:
    """Samples segmentation lattice paths for a batch of texts.

    Every path has a boundary between two bytes that are never adjacent in any piece, such as at
    the end of a word. The spans between these boundaries are independent, so sampling is
    vectorised across them.
    """

    def __init__(self, vocabulary: Vocabulary, alpha: float):
        self.vocabulary = vocabulary
        weights = dict.fromkeys(vocabulary.byte_ids, _BYTE_WEIGHT)
        weights.update(
            zip(vocabulary.piece_ids, np.exp(alpha * vocabulary.log_probabilities))
        )
        # Build a byte-level trie. A single-byte piece overrides the matching byte fallback id.
        edges, terminals = {}, {}
        self._joined = np.zeros((256, 256), bool)
        for piece in weights:
            node = _ROOT
            piece_bytes = vocabulary.spellings[piece]
            for byte in piece_bytes:
                node = edges.setdefault(node << 8 | byte, len(edges) + 2)
            terminals[node] = piece
            self._joined[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
        by_bytes = {
            vocabulary.spellings[piece]: (piece, float(w))
            for piece, w in weights.items()
        }
        self._endings = {
            s[i:]: (0, 0.0) for s in by_bytes for i in range(1, len(s))
        } | by_bytes
        num_nodes = len(edges) + 2
        self._child = np.zeros(num_nodes << 8, np.min_scalar_type(num_nodes))
        self._child[list(edges)] = list(edges.values())
        self._piece = np.zeros(num_nodes, np.int32)
        self._weight = np.zeros(num_nodes)
        self._piece[list(terminals)] = list(terminals.values())
        self._weight[list(terminals)] = [weights[piece] for piece in terminals.values()]

    def sample(self, texts: pa.BinaryArray, seeds: np.ndarray) -> pa.ListArray:
        prefixed = [
            self.vocabulary.prefix + text if text else b"" for text in each_value(texts)
        ]
        text_offsets = lengths_to_offsets([len(text) for text in prefixed])
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        rows = np.searchsorted(text_offsets, starts, side="right") - 1
        counters = seeds[rows] + (starts - text_offsets[rows]).view(np.uint64)

        ids_by_end = np.full(len(data), -1, np.int32)
        for span_idx in np.flatnonzero(lengths > _LONGEST_IN_STEP):
            span = slice(boundaries[span_idx], boundaries[span_idx + 1])
            self._sample_alone(
                data[span].tobytes(), counters[span_idx], ids_by_end[span]
            )
        short_spans = np.flatnonzero(lengths <= _LONGEST_IN_STEP)
        for a, b in batch_ranges_by_size(lengths[short_spans], _BYTES_PER_BATCH):
            order = short_spans[a:b][
                np.argsort(-lengths[short_spans[a:b]], kind="stable")
            ]
            steps = self._filter_forward(data, starts[order], lengths[order])
            self._sample_backward(
                steps, starts[order], lengths[order], counters[order], ids_by_end
            )
        end_positions = np.flatnonzero(ids_by_end >= 0)
        offsets = np.searchsorted(end_positions, text_offsets)
        return pa.ListArray.from_arrays(
            offsets, ids_by_end[end_positions], mask=texts.is_null()
        )

    def _filter_forward(
        self, data, starts, lengths
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the trie nodes and cumulative path weights of the pieces ending at each offset.

        Spans must be sorted by descending length. Each column is one span, and row `r` is the
        piece of `r + 1` bytes.
        """
        steps = []
        nodes = np.zeros((0, len(starts)), np.intp)
        prefix_weights = np.zeros((0, len(starts)))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for offset, count in enumerate(active_counts):
            roots = np.full((1, count), _ROOT)
            edges = (
                np.concatenate([roots, nodes[:, :count]]) << 8
                | data[starts[:count] + offset]
            )
            nodes = self._child.take(edges)
            in_trie = nodes != _DEAD
            depth = np.flatnonzero(in_trie.any(axis=1))[-1] + 1
            nodes = nodes[:depth]
            # Total path weight up to each piece's start, rescaled to avoid underflow and overflow.
            prefix_weights = np.concatenate(
                [np.ones((1, count)), prefix_weights[: depth - 1, :count]]
            )
            prefix_weights *= in_trie[:depth]
            cumulative = prefix_weights * self._weight.take(nodes)
            for row in range(1, depth):
                cumulative[row] += cumulative[row - 1]
            prefix_weights /= cumulative[-1]
            steps.append((nodes, cumulative))
        return steps

    def _sample_backward(
        self, steps, starts, lengths, counters, ids_by_end: np.ndarray
    ) -> None:
        """Sample each span's pieces in reverse, storing each id at the index of its last byte."""
        cursors = lengths - 1
        while steps:
            nodes, cumulative = steps.pop()
            offset = len(steps)
            active = np.flatnonzero(cursors[: nodes.shape[1]] == offset)
            if len(active):
                draws = _uniform(counters[active] + np.uint64(offset))
                active_cumulative = cumulative.take(active, axis=1)
                chosen = (active_cumulative < draws * active_cumulative[-1]).sum(axis=0)
                ids_by_end[starts[active] + offset] = self._piece[nodes[chosen, active]]
                cursors[active] = offset - chosen - 1

    def _sample_alone(
        self, span: bytes, counter: np.uint64, ids_by_end: np.ndarray
    ) -> None:
        """Run both passes on a single span, storing only the per-byte forward scaling factors."""
        scale_factors = array("d")

        def get_pieces_ending_at(end: int) -> tuple[list[int], list[float]]:
            pieces = []
            cumulative = []
            prefix_weight = 1.0
            total = 0.0
            for start in range(end, -1, -1):
                if not (entry := self._endings.get(span[start : end + 1])):
                    break
                if start < end:
                    prefix_weight /= scale_factors[start]
                total += prefix_weight * entry[1]
                pieces.append(entry[0])
                cumulative.append(total)
            return pieces, cumulative

        for end in range(len(span)):
            scale_factors.append(get_pieces_ending_at(end)[1][-1])
        draws = _uniform(counter + np.arange(len(span), dtype=np.uint64))
        while end >= 0:
            pieces, cumulative = get_pieces_ending_at(end)
            chosen = bisect_left(cumulative, draws[end] * cumulative[-1])
            ids_by_end[end] = pieces[chosen]
            end -= chosen + 1


def _uniform(counters: np.ndarray) -> np.ndarray:
    """Map each counter to a deterministic pseudorandom number in (0, 1]."""
    return ((splitmix64(counters) >> np.uint64(11)) + 1) * 2.0**-53


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if model.is_unknown(piece_id):
        return "\ufffd".encode()
    return (
        b""
        if model.is_control(piece_id)
        else piece.replace(_SPACE_MARKER, " ").encode()
    )
