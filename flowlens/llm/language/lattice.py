"""Word segmentation lattices over a fixed vocabulary of subword pieces."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from sentencepiece import SentencePieceProcessor

_END = 0


class Pieces:
    """A subword vocabulary stored as a byte trie, with single-byte fallback. A space marks the start of each word."""

    def __init__(self, pieces: Iterable[str]):
        self.pieces = sorted(
            {piece.encode() for piece in pieces}
            | {bytes([byte]) for byte in range(1, 256)}
        )
        prefixes = sorted(
            {
                piece[:length]
                for piece in self.pieces
                for length in range(len(piece) + 1)
            }
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._steps = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def load(cls, path: str) -> "Pieces":
        """Load the pieces of a SentencePiece model that can occur in words of lowercase letters."""
        model = SentencePieceProcessor(model_file=path)
        pieces = (
            model.id_to_piece(piece_id).replace("▁", " ")
            for piece_id in range(len(model))
        )
        return cls(
            piece
            for piece in pieces
            if regex.fullmatch(r" ?[\pL\pM]+", piece) and piece == piece.lower()
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def transitions(self) -> np.ndarray:
        """Build the table mapping (node, byte) to the next node, or 0 if none. It is too large to send to tasks."""
        table = np.zeros(
            (len(self.piece_at), 256), np.min_scalar_type(len(self.piece_at))
        )
        table.flat[self._steps] = np.arange(1, len(self.piece_at))
        return table


class Lattice:
    """A segmentation lattice for a batch of words. States are byte offsets and edges are the pieces between them."""

    def __init__(self, words: pa.Array, pieces: Pieces):
        self._pieces = pieces
        self._bytes = np.frombuffer(
            "".join([f" {word}\0" for word in words.to_pylist()]).encode(), np.uint8
        )
        self._ends = np.flatnonzero(self._bytes == _END)
        self._starts = np.append(0, self._ends + 1)[:-1]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood per language, marginalised over all segmentations.

        The input has shape (pieces, languages) and the result has shape (words, languages).
        """
        return self._forward(self._edges(), log_probabilities)[self._ends]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count in these words for one language, using the forward-backward algorithm."""
        edges = list(self._edges())
        forward = self._forward(edges, log_probabilities)
        backward = np.full_like(forward, -np.inf)
        backward[self._ends] = np.log(word_counts) - forward[self._ends]
        counts = np.zeros(len(self._pieces))
        for sources, length, piece_ids in reversed(edges):
            suffix_scores = log_probabilities[piece_ids] + backward[sources + length]
            backward[sources] = np.logaddexp(backward[sources], suffix_scores)
            np.add.at(counts, piece_ids, np.exp(forward[sources] + suffix_scores))
        return counts

    def _forward(
        self, edges: Iterable[tuple], log_probabilities: np.ndarray
    ) -> np.ndarray:
        forward = np.full((len(self._bytes), *log_probabilities.shape[1:]), -np.inf)
        forward[self._starts] = 0
        for sources, length, piece_ids in edges:
            incoming = forward.take(sources, 0) + log_probabilities.take(piece_ids, 0)
            current = forward.take(sources + length, 0)
            # Equivalent to np.logaddexp, which is not SIMD-vectorised.
            forward[sources + length] = np.maximum(current, incoming) + np.log1p(
                np.exp(-abs(current - incoming))
            )
        return forward

    def _edges(self) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield batches of (source offsets, length, piece ids) with at most one edge per word.

        Edges are in topological order: all edges into a state precede those out of it.
        """
        transitions = self._pieces.transitions()
        offsets = self._starts
        while len(offsets):
            sources = offsets
            nodes = np.zeros(len(offsets), int)
            length = 0
            while len(sources):
                nodes = transitions[nodes, self._bytes[sources + length]]
                active = np.flatnonzero(nodes)
                sources = sources[active]
                nodes = nodes[active]
                length = length + 1
                piece_ids = self._pieces.piece_at[nodes]
                terminal = np.flatnonzero(piece_ids >= 0)
                yield sources[terminal], length, piece_ids[terminal]
            offsets = offsets[self._bytes[offsets + 1] != _END] + 1
