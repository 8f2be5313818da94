"""Cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular Distance")."""

import numpy as np


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to rows of power-of-two length."""
    n_rows, width = vectors.shape
    for _ in range(width.bit_length() - 1):
        even, odd = vectors[:, 0::2], vectors[:, 1::2]
        vectors = np.hstack([even + odd, even - odd])
    return vectors.reshape(n_rows, width) / np.sqrt(width)


class CrossPolytopeLSH:
    """A family of ``tables`` hash functions, each mapping vectors to ``2 ** bits`` buckets.

    A vector's direction from ``centre`` is rotated by three rounds of random sign flips and
    Hadamard transforms, then hashed to the nearest signed axis. Each table concatenates as many of
    these codes as it needs to fill ``bits``; the last code may use only a subset of the axes.
    """

    def __init__(self, centre: np.ndarray, tables: int, bits: int, seed: int) -> None:
        self.centre = centre
        self.tables = tables
        self.buckets = 1 << bits
        self.width = 1 << (len(centre) - 1).bit_length()
        code_bits = self.width.bit_length()
        self.axes = [
            1 << min(code_bits, bits - used) - 1 for used in range(0, bits, code_bits)
        ]
        shape = (tables, len(self.axes), 3, self.width)
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def probe(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return the top ``probes`` buckets per vector and table, the vector's own bucket first.

        Bucket ids are unique across tables. Buckets are ranked by the sum of the vector's
        coordinates on their axes, highest first.
        """
        directions = np.zeros((len(vectors), self.width))
        directions[:, : len(self.centre)] = vectors - self.centre
        directions /= np.maximum(
            np.linalg.norm(directions, axis=1, keepdims=True), 1e-300
        )
        by_table = [self._best(directions, signs, probes) for signs in self.signs]
        return (
            np.stack(by_table, axis=1) + self.buckets * np.arange(self.tables)[:, None]
        )

    def _best(
        self, directions: np.ndarray, signs: np.ndarray, probes: int
    ) -> np.ndarray:
        n_rows = len(directions)
        scores = np.zeros((n_rows, 1))
        codes = np.zeros((n_rows, 1), np.int64)
        for n_axes, flips in zip(self.axes, signs):
            rotated = directions
            for flip in flips:
                rotated = hadamard_transform(rotated * flip)
            vertex_scores = np.hstack([rotated[:, :n_axes], -rotated[:, :n_axes]])
            # Pruning is safe: a prefix outside the top ``probes`` cannot extend to a top code.
            extended_scores = (scores[:, :, None] + vertex_scores[:, None, :]).reshape(
                n_rows, -1
            )
            if probes == 1:
                top_indices = extended_scores.argmax(axis=1, keepdims=True)
            else:
                top_indices = np.argsort(-extended_scores, axis=1, kind="stable")[
                    :, :probes
                ]
            prefix_indices, vertices = np.divmod(top_indices, 2 * n_axes)
            scores = np.take_along_axis(extended_scores, top_indices, axis=1)
            codes = (
                np.take_along_axis(codes, prefix_indices, axis=1) * 2 * n_axes
                + vertices
            )
        return codes
