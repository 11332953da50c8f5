"""Plans sequence packing from a length histogram using non-negative least squares (NNLS; Krell et al., 2021).

The problem size and plan size depend only on the context window, not on the number of chunks.
"""

from __future__ import annotations

import bisect
import math
from operator import attrgetter
from typing import NamedTuple

import numpy as np

# Lengths are binned into at most this many classes for NNLS; space left by rounding up is filled greedily.
_NUM_LENGTH_CLASSES = 256


class Placement(NamedTuple):
    """The location of a group of equal-length chunks with consecutive ranks.

    Chunks are placed contiguously from ``position``, a global token offset across all sequences. The starting
    offset advances by one window after every ``per_sequence`` chunks.
    """

    length: int
    first_rank: int
    pieces: int
    position: int
    per_sequence: int


class _PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``room`` free tokens and (length, count) pairs in ``content``."""

    room: int
    repeats: int
    content: tuple[tuple[int, int], ...]


def plan_sequences(
    histogram: dict[int, int], window: int, max_padding: float
) -> list[Placement]:
    """Return placements for all chunks in ``histogram``, which maps lengths from 1 to ``window`` to chunk counts.

    Patterns whose padding fraction exceeds ``max_padding`` are discarded. Their chunks are concatenated
    at the end, and are the only ones that can span two sequences.
    """
    remaining_counts = np.zeros(window + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    patterns = _fit_residuals(
        _fit_combinations(remaining_counts, window), remaining_counts, window
    )

    placements = []
    next_ranks = [0] * (window + 1)
    position = 0

    def add_placement(
        length: int, num_chunks: int, start: int, per_sequence: int
    ) -> None:
        placements.append(
            Placement(length, next_ranks[length], num_chunks, start, per_sequence)
        )
        next_ranks[length] += num_chunks

    for padding, repeats, content in patterns:
        if padding <= max_padding * window:
            offset = 0
            for length, num_chunks in content:
                add_placement(
                    length, repeats * num_chunks, position + offset, num_chunks
                )
                offset += length * num_chunks
            position += repeats * window
    for length in sorted(histogram):
        if num_chunks := histogram[length] - next_ranks[length]:
            add_placement(length, num_chunks, position, num_chunks)
            position += length * num_chunks
    return placements


def enumerate_combinations(total: int) -> np.ndarray:
    """Return all integer partitions of ``total`` into at most three parts, each as a descending, zero-padded row."""
    combinations = [
        (total - smallest - middle, middle, smallest)
        for smallest in range(total // 3 + 1)
        for middle in range(smallest, (total - smallest) // 2 + 1)
    ]
    return np.array(combinations)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||matrix @ x - target||``, using the Lawson-Hanson active set method."""
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(0, int)
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    for _ in range(10 * len(target)):
        gradient = (target - matrix[:, active] @ solution[active]) @ matrix
        gradient[active] = 0
        if gradient.max() <= tolerance:
            break
        active = np.append(active, gradient.argmax())
        while True:
            columns = matrix[:, active]
            current = solution[active]
            unconstrained = np.linalg.solve(columns.T @ columns, columns.T @ target)
            if (unconstrained >= 0).all():
                solution[active] = unconstrained
                break
            # Step towards the unconstrained solution until a coefficient reaches zero, then remove it from ``active``.
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = current[infeasible] / (
                current[infeasible] - unconstrained[infeasible]
            )
            solution[active] = np.maximum(
                0, current + step_sizes.min() * (unconstrained - current)
            )
            solution[active[infeasible[step_sizes.argmin()]]] = 0
            active = np.delete(active, infeasible[step_sizes.argmin()])
    return solution


def _fit_combinations(
    remaining_counts: np.ndarray, window: int
) -> list[_PackingPattern]:
    """Build patterns from the rounded NNLS solution while chunks remain, decrementing ``remaining_counts`` in place."""
    class_width = math.ceil(window / _NUM_LENGTH_CLASSES)
    num_classes = window // class_width
    combinations = enumerate_combinations(num_classes)
    packing_matrix = np.zeros((num_classes + 1, len(combinations)), order="F")
    np.add.at(packing_matrix, (combinations, np.arange(len(combinations))[:, None]), 1)
    class_counts = (
        remaining_counts[1 : num_classes * class_width + 1]
        .reshape(num_classes, class_width)
        .sum(axis=1)
    )
    counts = np.rint(
        non_negative_least_squares(packing_matrix[1:], class_counts.astype(float))
    ).astype(np.int64)

    patterns = []
    for combination, count in zip(
        combinations[counts > 0].tolist(), counts[counts > 0].tolist()
    ):
        while count and (
            lengths := _longest_remaining_lengths(
                remaining_counts, combination, class_width
            )
        ):
            repeats = min(
                count,
                *(
                    int(remaining_counts[length]) // lengths.count(length)
                    for length in lengths
                ),
            )
            np.subtract.at(remaining_counts, lengths, repeats)
            patterns.append(
                _PackingPattern(
                    window - sum(lengths),
                    repeats,
                    tuple((length, 1) for length in lengths),
                )
            )
            count -= repeats
    return patterns


def _longest_remaining_lengths(
    remaining_counts: np.ndarray, combination: list[int], class_width: int
) -> list[int]:
    """Return the longest available length per class. Exhausted classes are skipped, leaving space for residuals."""
    lengths = []
    for length_class in filter(None, combination):
        candidates = range(
            length_class * class_width, (length_class - 1) * class_width, -1
        )
        lengths += [
            length
            for length in candidates
            if remaining_counts[length] > lengths.count(length)
        ][:1]
    return lengths


def _fit_residuals(
    patterns: list[_PackingPattern], remaining_counts: np.ndarray, window: int
) -> list[_PackingPattern]:
    """Pack the remaining chunks using best-fit decreasing, adding new sequences as needed."""
    patterns = sorted(
        [*patterns, _PackingPattern(window, int(remaining_counts.sum()), ())]
    )
    for length in np.flatnonzero(remaining_counts)[::-1].tolist():
        num_chunks = int(remaining_counts[length])
        while num_chunks:
            free_tokens, repeats, content = patterns.pop(
                bisect.bisect_left(patterns, length, key=attrgetter("room"))
            )
            per_sequence = min(free_tokens // length, num_chunks)
            num_sequences = min(repeats, num_chunks // per_sequence)
            bisect.insort(
                patterns,
                _PackingPattern(
                    free_tokens - per_sequence * length,
                    num_sequences,
                    (*content, (length, per_sequence)),
                ),
            )
            if num_sequences < repeats:
                bisect.insort(
                    patterns,
                    _PackingPattern(free_tokens, repeats - num_sequences, content),
                )
            num_chunks -= per_sequence * num_sequences
    return [pattern for pattern in patterns if pattern.content]
