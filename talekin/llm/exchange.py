"""Exchange clustering: reassign words to classes to increase a bigram model's likelihood (Martin et al., 1998)."""

from typing import NamedTuple

import numpy as np


class NeighbourCounts(NamedTuple):
    """Per-class counts of the other words that precede and follow a word, and how often it follows itself."""

    before: np.ndarray
    after: np.ndarray
    itself: float

    def add_to(
        self, bigrams: np.ndarray, target_class: int, multiplier: int = 1
    ) -> None:
        bigrams[:, target_class] += multiplier * self.before
        bigrams[target_class] += multiplier * self.after
        bigrams[target_class, target_class] += multiplier * self.itself


def compute_log_likelihood(bigrams: np.ndarray) -> float:
    """Compute the class-dependent part of the training log-likelihood from class bigram counts."""
    return _x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(axis=1)).sum()


def class_pairs(
    word_bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    membership = np.eye(n_classes)[classes]
    return membership.T @ word_bigrams @ membership


def gains(bigrams: np.ndarray, context: NeighbourCounts) -> np.ndarray:
    """Return the log-likelihood gain of adding a word to each class. `bigrams` must exclude the word's counts."""
    successors = np.flatnonzero(context.after)
    predecessors = np.flatnonzero(context.before)
    diagonal = np.diag(bigrams)
    row_gain = _x_log_x_delta(bigrams[:, successors], context.after[successors]).sum(
        axis=1
    ) - _x_log_x_delta(diagonal, context.after)
    column_gain = _x_log_x_delta(
        bigrams[predecessors].T, context.before[predecessors]
    ).sum(axis=1) - _x_log_x_delta(diagonal, context.before)
    diagonal_gain = _x_log_x_delta(
        diagonal, context.before + context.after + context.itself
    )
    return (
        row_gain
        + column_gain
        + diagonal_gain
        - 2
        * _x_log_x_delta(
            bigrams.sum(axis=1) + context.before, context.after.sum() + context.itself
        )
    )


def compute_move_gains(
    bigrams: np.ndarray, contexts: NeighbourCounts, classes: np.ndarray
) -> np.ndarray:
    """Return a word-by-class matrix of log-likelihood gains from moving each word while the others stay fixed.

    `bigrams` must include the words' counts under their current `classes`.
    """
    membership = np.eye(len(bigrams), dtype=bool)[classes]
    within_class = contexts.before + contexts.after + contexts.itself[:, None]
    counts = (contexts.after.sum(axis=1) + contexts.itself)[:, None]
    gain = _compute_row_gains(bigrams, contexts.after, contexts.before, classes)
    gain += _compute_row_gains(bigrams.T, contexts.before, contexts.after, classes)
    gain += _x_log_x_delta(
        np.diag(bigrams) - membership * within_class, within_class
    ) - 2 * _x_log_x_delta(bigrams.sum(axis=1) - membership * counts, counts)
    return gain - gain[membership][:, None]


def compute_gain_tolerance(bigrams: np.ndarray) -> float:
    """Return the gain a move must exceed, so that rounding error cannot make a word oscillate between classes."""
    return 1e-12 * _x_log_x(bigrams.sum() + 2)


def run_exchange_clustering(
    word_bigrams: np.ndarray, classes: np.ndarray, n_classes: int, fixed: int
) -> np.ndarray:
    """Greedily move each word to its best class until no move improves the likelihood.

    The first `fixed` classes are reserved for the first `fixed` words, which never move.
    """
    classes, bigrams = classes.copy(), class_pairs(word_bigrams, classes, n_classes)
    off_diagonal = word_bigrams - np.diag(np.diag(word_bigrams))
    tolerance = compute_gain_tolerance(word_bigrams)
    converged = False
    while not converged:
        converged = True
        for word in range(fixed, len(classes)):
            class_counts = (
                np.bincount(classes, counts, n_classes)
                for counts in (off_diagonal[:, word], off_diagonal[word])
            )
            context = NeighbourCounts(*class_counts, word_bigrams[word, word])
            context.add_to(bigrams, classes[word], -1)
            gain = gains(bigrams, context)
            best_class = fixed + gain[fixed:].argmax()
            if gain[best_class] > gain[classes[word]] + tolerance:
                classes[word], converged = best_class, False
            context.add_to(bigrams, classes[word])
    return classes


def _compute_row_gains(
    bigrams: np.ndarray, after: np.ndarray, before: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Compute each word's off-diagonal gain in each class's row, after removing the word from its current class."""
    membership = np.eye(len(bigrams), dtype=bool)[classes]
    other_class_counts = np.where(membership, 0, after)
    gain = _x_log_x_delta(bigrams.T[classes] - before, after[membership][:, None])
    for successor, counts in enumerate(other_class_counts.T):
        words = np.flatnonzero(counts)
        unique_counts, inverse = np.unique(counts[words], return_inverse=True)
        deltas = _x_log_x_delta(bigrams[:, successor], unique_counts[:, None])
        deltas[:, successor] = 0
        gain[words] += deltas[inverse]
    gain[membership] = _x_log_x_delta(
        bigrams[classes] - other_class_counts, other_class_counts
    ).sum(axis=1)
    return gain


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)
