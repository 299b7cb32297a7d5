"""Classify tokens as random strings or ordinary identifiers using two character-level Markov models.

Each model gives the probability of a character given the previous two. Spark counts these trigrams in labelled
tokens, and a token's score is its log-likelihood ratio, which is positive when the random model fits better.
Unlike an entropy threshold, this recognizes that ``getUserAccountBalance2`` is made of words.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from tillbook.llm.arrays import lengths_to_offsets

TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

_START = "^"
_CLASSES = (
    _START,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_CLASS_MODEL_WEIGHT = 0.3
_ALPHABET = "".join(_CLASSES)
_BYTE_TO_SYMBOL = np.array(
    [max(_ALPHABET.find(chr(byte)), 0) for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class RandomnessModel:
    """Trigram model where ``log_ratios[a, b, c]`` is log P_random(c | a, b) - log P_identifier(c | a, b)."""

    log_ratios: np.ndarray

    def score(self, tokens: Sequence[str]) -> np.ndarray:
        """Return each ASCII token's log-likelihood ratio in nats. Characters outside the alphabet contribute 0."""
        symbols = _encode_symbols(
            "".join(2 * _START + token for token in tokens) + 2 * _START
        )
        trigram_scores = self.log_ratios[symbols[:-2], symbols[1:-1], symbols[2:]]
        return np.add.reduceat(
            trigram_scores,
            lengths_to_offsets([len(token) + 2 for token in tokens])[:-1],
            dtype=np.float64,
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both models to rows of ``token`` and boolean ``is_random``. Rows with a null in either are ignored.

    The input can be any size, since only one count per label and trigram is collected to the driver.
    """
    padded = concat(
        lit(2 * _START), regexp_replace("token", f"[^{TOKEN_CHARACTER[1:]}", _START)
    )
    trigram = explode(regexp_extract_all(padded, lit(f"(?=(..{TOKEN_CHARACTER}))")))
    trigrams = samples.dropna(subset=["token", "is_random"]).select(
        "is_random", trigram.alias("triple")
    )
    trigram_counts = trigrams.groupBy("is_random", "triple").count().toArrow()

    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    symbols = _encode_symbols("".join(trigram_counts["triple"].to_pylist())).reshape(
        -1, 3
    )
    counts[(trigram_counts["is_random"].to_numpy().astype(int), *symbols.T)] = (
        trigram_counts["count"].to_numpy()
    )
    log_ratios = np.log(
        _transition_probabilities(counts[1]) / _transition_probabilities(counts[0])
    ).astype(np.float32)
    log_ratios[:, :, _ALPHABET.index(_START)] = 0
    return RandomnessModel(log_ratios)


def _encode_symbols(text: str) -> np.ndarray:
    return _BYTE_TO_SYMBOL[np.frombuffer(text.encode("ascii"), np.uint8)]


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Interpolate the character and character-class models so that foreign words are not flagged as secrets."""
    class_ids = np.repeat(np.arange(len(_CLASSES)), [len(chars) for chars in _CLASSES])
    class_trigrams = np.ix_(class_ids, class_ids, class_ids)
    class_counts = np.zeros([len(_CLASSES)] * 3)
    np.add.at(class_counts, class_trigrams, counts)
    class_model_probs = (
        _witten_bell_smooth(class_counts)[class_trigrams]
        / np.bincount(class_ids)[class_ids]
    )
    return (1 - _CLASS_MODEL_WEIGHT) * _witten_bell_smooth(
        counts
    ) + _CLASS_MODEL_WEIGHT * class_model_probs


def _witten_bell_smooth(counts: np.ndarray) -> np.ndarray:
    """Return P(last symbol | context), using Witten-Bell interpolation with lower-order models."""
    lower_order_probs = (
        _witten_bell_smooth(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    n_distinct = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_distinct * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + n_distinct
    )
