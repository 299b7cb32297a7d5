"""A SentencePiece vocabulary and the lattice of all possible segmentations of a batch of words."""

import numpy as np
import pyarrow as pa
import sentencepiece

from tillbook.llm.arrays import (
    build_binary_array,
    unpack_string_array,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
    run_length_encode,
)

END = -1

_WORD_BOUNDARY_MARKER = "▁"
_ROOT = 0
_ZIPF_SHIFT = 10
_CERTAINTY_THRESHOLD = 1 - 1e-6


class Vocabulary:
    """Vocabulary of a SentencePiece model with byte fallback, a dummy prefix and no text normalization.

    Unigram model scores are log-probabilities. BPE model scores are only merge ranks, so they are converted to
    log-probabilities using Zipf's law.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = "Aﬁ  Ａ\n\x01"
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if (
            processor.normalize(probe)
            != f" {probe}".replace(" ", _WORD_BOUNDARY_MARKER)
            or processor.unk_id() in self.byte_ids
        ):
            raise ValueError(
                "the model must have byte fallback and a dummy prefix, and must not normalize text"
            )

        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        texts = {
            piece: processor.id_to_piece(piece).replace(_WORD_BOUNDARY_MARKER, " ")
            for piece in normal_ids
        }
        piece_bytes = {piece: text.encode() for piece, text in texts.items()}
        fallback_bytes = {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        self._spelling = pa.array(
            [piece_bytes.get(piece) or fallback_bytes.get(piece, b"") for piece in ids]
        )
        self.lengths = np.diff(unpack_string_array(self._spelling)[1])
        self.is_character = np.array([len(texts.get(piece, "")) == 1 for piece in ids])
        self.log_probabilities = _log_probabilities(
            np.array([processor.get_score(piece) for piece in ids]), normal_ids
        )

        self._adjacent = np.zeros((256, 256), bool)
        self._adjacent[:, 0x80:0xC0] = True
        self._adjacent[
            tuple(
                zip(
                    *{
                        pair
                        for token in piece_bytes.values()
                        for pair in zip(token, token[1:])
                    }
                )
            )
        ] = True
        self._base, self._parent, self._piece = _build_trie(piece_bytes)

    def boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the character boundaries that no piece can span. These split text into independent words."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def matches(
        self, data: np.ndarray, bytes_left: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return ``(positions, pieces)`` for all matches, longest first, then byte fallbacks for unknown characters."""
        positions = np.arange(len(data))
        states = np.full(len(data), _ROOT)
        matches, is_known = [], np.zeros(len(data), bool)
        while len(positions):
            next_states = self._base[states] + data[positions + len(matches)]
            valid = np.flatnonzero(self._parent[next_states] == states)
            positions = positions[valid]
            states = next_states[valid]
            terminal = np.flatnonzero(self._piece[states] >= 0)
            starts = positions[terminal]
            pieces = self._piece[states[terminal]]
            is_known[starts[self.is_character[pieces]]] = True
            matches.append((starts, pieces))
            extendable = np.flatnonzero(bytes_left[positions] > len(matches))
            positions = positions[extendable]
            states = states[extendable]
        unknown = np.flatnonzero(~is_known)
        return [*reversed(matches), (unknown, self.byte_ids[data[unknown]])]

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to bytes, including the leading space. Control pieces decode to empty bytes."""
        data, piece_offsets = unpack_string_array(self._spelling.take(ids))
        return build_binary_array(data, piece_offsets[offsets])


class Lattice:
    """Segmentation lattice with a node for each byte of each word and an edge for each piece starting at that byte.

    A path's probability is proportional to the product of its pieces' probabilities, raised to ``alpha``. The edges
    of node i are ``range(first_edge[i], first_edge[i + 1])``. ``log_step`` is each edge's log transition probability
    given its source node, marginalized over all segmentations of the rest of the word.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array, alpha: float):
        data, offsets = unpack_string_array(words)
        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        # Number nodes by distance from the end of the word, so each backward pass step covers a contiguous range.
        by_distance = np.argsort(
            bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0))),
            kind="stable",
        )
        node_at = np.full(len(data) + 1, END, np.int32)
        node_at[by_distance] = np.arange(len(data))
        self.start = node_at[offsets[:-1]]
        node_after = node_at.copy()
        node_after[offsets] = END

        matches = vocabulary.matches(data, bytes_left)
        degrees = np.bincount(
            np.concatenate([starts for starts, _ in matches]), minlength=len(data)
        )[by_distance]
        self.first_edge = lengths_to_offsets(degrees)
        self.source = np.repeat(np.arange(len(data), dtype=np.int32), degrees)
        self.piece, self.target = np.empty((2, len(self.source)), np.int32)
        next_free = self.first_edge[node_at[:-1]]
        for starts, pieces in matches:
            edges = next_free[starts]
            self.piece[edges], self.target[edges] = (
                pieces,
                node_after[starts + vocabulary.lengths[pieces]],
            )
            next_free[starts] = edges + 1

        self.log_step = alpha * vocabulary.log_probabilities[self.piece]
        log_beta = np.zeros(len(data) + 1)
        level_offsets = run_length_encode(bytes_left[by_distance])[1].tolist()
        for start, end in zip(level_offsets, level_offsets[1:]):
            edges = slice(self.first_edge[start], self.first_edge[end])
            self.log_step[edges] += log_beta[self.target[edges]]
            log_beta[start:end] = np.logaddexp.reduceat(
                self.log_step[edges], self.first_edge[start:end] - edges.start
            )
        self.log_step -= log_beta[self.source]
        self.step = np.exp(self.log_step)
        with np.errstate(divide="ignore"):
            self.log_other = np.log1p(-self.step)
        # 1 - p loses precision when p is close to 1, so sum the probabilities of the sibling edges instead.
        dominant = np.flatnonzero(self.step > _CERTAINTY_THRESHOLD)
        dominant = dominant[degrees[self.source[dominant]] > 1]
        self.log_other[dominant] = self._log_siblings(
            dominant, degrees[self.source[dominant]]
        )

    def sample(
        self, words: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per given word using its seed. Return the concatenated edges and per-word offsets."""
        sample_ids = np.arange(len(words))
        nodes = self.start[words]
        steps = []
        lengths = np.zeros(len(words), np.int64)
        while len(sample_ids):
            seeds = splitmix64_mix(seeds)
            edges = self._draw_edges(
                nodes, (seeds >> np.uint64(11)).view(np.int64) * 2.0**-53
            )
            steps.append((sample_ids, edges))
            lengths[sample_ids] = len(steps)
            nodes = self.target[edges]
            active = np.flatnonzero(nodes != END)
            sample_ids = sample_ids[active]
            nodes = nodes[active]
            seeds = seeds[active]
        offsets = lengths_to_offsets(lengths)
        path = np.empty(offsets[-1], np.int64)
        for step, (sample_ids, edges) in enumerate(steps):
            path[offsets[sample_ids] + step] = edges
        return path, offsets

    def _log_siblings(self, edges: np.ndarray, degrees: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of each edge's siblings, given the source nodes' out-degrees."""
        siblings = concat_ranges(self.first_edge[self.source[edges]], degrees)
        siblings = siblings[siblings != np.repeat(edges, degrees)]
        return np.logaddexp.reduceat(
            self.log_step[siblings], lengths_to_offsets(degrees - 1)[:-1]
        )

    def _draw_edges(self, nodes: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        edges = self.first_edge[nodes]
        last_edges = self.first_edge[nodes + 1] - 1
        uniform -= self.step[edges]
        active = np.flatnonzero((uniform >= 0) & (edges < last_edges))
        while len(active):
            edges[active] = candidates = edges[active] + 1
            uniform[active] = remainder = uniform[active] - self.step[candidates]
            active = active[(remainder >= 0) & (candidates < last_edges[active])]
        return edges


def _log_probabilities(scores: np.ndarray, normal_ids: list[int]) -> np.ndarray:
    normal_scores = scores[normal_ids]
    if np.array_equal(normal_scores, normal_scores.round()):
        weights = 1 / (
            np.argsort(np.argsort(-normal_scores, kind="stable")) + _ZIPF_SHIFT
        )
        normal_scores = np.log(weights / weights.sum())
    result = np.full(len(scores), normal_scores.min())
    result[normal_ids] = normal_scores
    return result


def _build_trie(
    piece_bytes: dict[int, bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a double-array trie, where byte b transitions from state s to ``t = base[s] + b`` if ``parent[t] == s``."""
    transitions: dict[bytes, set[int]] = {}
    for token in piece_bytes.values():
        for length in range(len(token)):
            transitions.setdefault(token[:length], set()).add(token[length])
    size = 512 + sum(
        max(next_bytes) - min(next_bytes) + 1 for next_bytes in transitions.values()
    )
    base = np.zeros(size, np.int64)
    parent = np.full(size, -1)
    piece = np.full(size, -1)
    states, next_free = {b"": _ROOT}, 256
    for prefix, next_bytes in transitions.items():
        state = states[prefix]
        base[state] = next_free - min(next_bytes)
        for byte in next_bytes:
            states[prefix + bytes([byte])] = child = next_free - min(next_bytes) + byte
            parent[child] = state
        next_free += max(next_bytes) - min(next_bytes) + 1
    piece[[states[token] for token in piece_bytes.values()]] = list(piece_bytes)
    return base, parent, piece
