"""Cheap, overlapping text quality heuristics, and a label model that estimates their accuracies.

Each heuristic measures the fraction of a text that differs from prose in some way. None depends on
a word list, so they apply to any language that separates words with spaces.
"""

import re
import unicodedata
from collections import Counter
from dataclasses import dataclass
from itertools import batched
from operator import eq

import numpy as np

KEEP, ABSTAIN, REJECT = 1, 0, -1

# Common sentence punctuation. Dashes, brackets and other quotes are matched by Unicode category.
_SENTENCE_PUNCTUATION = ".,;:!?'\"/¡¿…、。，；：！？،؟।"

# The shape of a regular word or number: `A` is uppercase, `a` other letters and `9` digits.
_PLAIN_WORD_SHAPE = re.compile(rb"\.?(A?a|A|9)(\.(A?a|A|9))*\.?")
_LETTER_OR_DIGIT = re.compile(rb"[Aa9]")

# Smooth the ratios with pseudocounts of clean text, so one unusual word cannot get a text rejected.
_EXTRA_WORDS, _EXTRA_CHARACTERS = 6, 30

_NEARBY_WORDS = 8


def _classify_char(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return " "
    if category[0] in "LM":
        return "A" if category == "Lu" else "a"
    if category[0] == "N":
        return "9"
    is_punctuation = character in _SENTENCE_PUNCTUATION or category in (
        "Pd",
        "Ps",
        "Pe",
        "Pi",
        "Pf",
    )
    return "." if is_punctuation else "#"


# Character class lookup for the Basic Multilingual Plane. Higher code points are clipped to the
# last entry, so they count as symbols.
_CHAR_CLASSES = np.frombuffer(
    "".join(_classify_char(chr(code)) for code in range(1 << 16)).encode(), np.uint8
)


@dataclass(frozen=True)
class TextProfile:
    """Word counts, word shape counts and quality signals (each from 0 to 1) for a full text."""

    words: Counter
    shapes: Counter
    signals: dict[str, float]

    @classmethod
    def of(cls, text: str) -> "TextProfile":
        char_classes = _CHAR_CLASSES.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )
        class_counts = np.bincount(char_classes, minlength=128)
        n_upper, n_other_letters, n_digits, n_punctuation, n_symbols = class_counts[
            list(b"Aa9.#")
        ].tolist()
        smoothed_char_count = (
            n_upper
            + n_other_letters
            + n_digits
            + n_punctuation
            + n_symbols
            + _EXTRA_CHARACTERS
        )
        # Word shapes collapse runs of letters or digits, but keep every punctuation mark and symbol.
        shape_mask = char_classes < ord("9")
        shape_mask[:1] = True
        shape_mask[1:] |= char_classes[1:] != char_classes[:-1]
        shapes = Counter(char_classes[shape_mask].tobytes().split())

        tokens = text.encode().lower().split()
        words = Counter(tokens)
        smoothed_word_count = len(tokens) + _EXTRA_WORDS
        top_repeats = [count - 1 for count in sorted(words.values())[-5:]]
        n_distinct_trigrams = len(set(zip(tokens, tokens[1:], tokens[2:])))
        n_distinct_nearby = sum(map(len, map(set, batched(tokens, _NEARBY_WORDS))))
        adjacent_repeats = bytes(map(eq, tokens, tokens[1:]))
        smoothed_shape_count = shapes.total() + _EXTRA_WORDS
        n_irregular = sum(
            count
            for shape, count in shapes.items()
            if not _PLAIN_WORD_SHAPE.fullmatch(shape)
        )
        n_non_alnum = sum(
            count
            for shape, count in shapes.items()
            if not _LETTER_OR_DIGIT.search(shape)
        )
        signals = {
            "symbols": n_symbols / smoothed_char_count,
            "non_letters": (n_digits + n_punctuation + n_symbols) / smoothed_char_count,
            "capitals": n_upper / (n_upper + n_other_letters + _EXTRA_CHARACTERS),
            "odd_words": n_irregular / smoothed_shape_count,
            "bare_marks": n_non_alnum / smoothed_shape_count,
            "stutter": adjacent_repeats.count(1) / smoothed_word_count,
            "long_stutter": 2 * adjacent_repeats.count(b"\1\1") / smoothed_word_count,
            "nearby_repeats": (len(tokens) - n_distinct_nearby) / smoothed_word_count,
            "repeated_phrases": (max(0, len(tokens) - 2) - n_distinct_trigrams)
            / smoothed_word_count,
            "top_word": max(top_repeats, default=0) / smoothed_word_count,
            "top_five_words": sum(top_repeats) / smoothed_word_count,
        }
        return cls(words, shapes, signals)


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes on one signal and abstains between its two thresholds."""

    signal: str
    keep_up_to: float
    reject_from: float

    def vote(self, profile: TextProfile) -> int:
        value = profile.signals[self.signal]
        if value <= self.keep_up_to:
            return KEEP
        return REJECT if value >= self.reject_from else ABSTAIN


LABELLERS = (
    Labeller("symbols", 0.02, 0.05),
    Labeller("non_letters", 0.10, 0.30),
    Labeller("capitals", 0.15, 0.40),
    Labeller("odd_words", 0.12, 0.30),
    Labeller("bare_marks", 0.08, 0.25),
    Labeller("stutter", 0.05, 0.25),
    Labeller("long_stutter", 0.03, 0.20),
    Labeller("nearby_repeats", 0.15, 0.33),
    Labeller("repeated_phrases", 0.20, 0.60),
    Labeller("top_word", 0.15, 0.30),
    Labeller("top_five_words", 0.35, 0.60),
)

# Prior labeller accuracies, and the strength of the prior as a document pseudocount.
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_JUNK = 0.5
_PRIOR_DOCUMENTS = 10

# Minimum accuracies, which define good texts as those that labellers rarely reject. Without them,
# a single-class corpus would still be split into two classes.
_LEAST_ON_GOOD, _LEAST_ON_JUNK = 0.97, 0.15

# Cap accuracies so that no labeller can outvote all the others, regardless of corpus size.
_MAX_PROBABILITY = 0.999

_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """A model of labellers as independent given the true label (Dawid and Skene, 1979).

    Attributes:
        good_share: The fraction of good texts in the corpus.
        accuracy_on_good: Per-labeller probability that a vote cast on a good text is KEEP.
        accuracy_on_junk: Per-labeller probability that a vote cast on a junk text is REJECT.
    """

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run expectation-maximisation on vote patterns and their counts until convergence."""
        ones = np.ones(votes.shape[1])
        p_good = cls(0.5, _PRIOR_ON_GOOD * ones, _PRIOR_ON_JUNK * ones).posterior(votes)
        while True:
            good_weights = counts * p_good
            junk_weights = counts * (1 - p_good)
            model = cls(
                (good_weights.sum() + 1) / (counts.sum() + 2),
                _estimate_accuracies(votes, good_weights, KEEP, _PRIOR_ON_GOOD).clip(
                    _LEAST_ON_GOOD, _MAX_PROBABILITY
                ),
                _estimate_accuracies(votes, junk_weights, REJECT, _PRIOR_ON_JUNK).clip(
                    _LEAST_ON_JUNK, _MAX_PROBABILITY
                ),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < _CONVERGENCE_TOLERANCE:
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good, for each row of votes."""
        good_accuracy = self.accuracy_on_good
        junk_accuracy = self.accuracy_on_junk
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + (votes == KEEP) @ np.log(good_accuracy / (1 - junk_accuracy))
            + (votes == REJECT) @ np.log((1 - good_accuracy) / junk_accuracy)
        )


def sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2


def _estimate_accuracies(
    votes: np.ndarray, weights: np.ndarray, correct_vote: int, prior: float
) -> np.ndarray:
    correct = weights @ (votes == correct_vote)
    total = weights @ (votes != ABSTAIN)
    return (correct + prior * _PRIOR_DOCUMENTS) / (total + _PRIOR_DOCUMENTS)
