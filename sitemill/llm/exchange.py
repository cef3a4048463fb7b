"""Reassignment steps for exchange clustering (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998).

The likelihood of a class bigram model increases with the sum of n log n over the class bigram counts,
minus twice the same sum over the class unigram counts. Each step removes a word from its class and
assigns it to the class with the largest likelihood gain.
"""

import numpy as np

# Classes reserved for the end-of-text token and for unassigned words. Words are never moved into them.
END_CLASS, WAITING_CLASS = 0, 1
RESERVED_CLASSES = 2

_MIN_GAIN = 1e-12


def cluster_words(bigrams: np.ndarray, n_classes: int) -> np.ndarray:
    """Reassign words one at a time until no move improves the likelihood, and return their classes.

    `bigrams` is the word bigram count matrix. Its first index is the end-of-text token, and its last
    index represents all unassigned words.
    """
    initial_classes = RESERVED_CLASSES + np.arange(len(bigrams) - 2) % (
        n_classes - RESERVED_CLASSES
    )
    classes = np.concatenate([[END_CLASS], initial_classes, [WAITING_CLASS]])
    class_bigrams = count_class_pairs(bigrams, classes, n_classes)
    min_gain = _MIN_GAIN * _n_log_n(bigrams.sum())

    def update_counts(word_class: int, sign: int) -> None:
        class_bigrams[:, word_class] += sign * left_counts
        class_bigrams[word_class] += sign * right_counts
        class_bigrams[word_class, word_class] += sign * self_count

    has_moved = True
    while has_moved:
        has_moved = False
        for word in range(1, len(bigrams) - 1):
            current_class, self_count = classes[word], bigrams[word, word]
            left_counts, right_counts = (
                np.bincount(classes, counts, n_classes)
                for counts in (bigrams[:, word], bigrams[word])
            )
            left_counts[current_class] -= self_count
            right_counts[current_class] -= self_count
            update_counts(current_class, -1)
            within_class_counts = class_bigrams.diagonal()
            gains = (
                _n_log_n_delta(class_bigrams, left_counts[:, None]).sum(axis=0)
                + _n_log_n_delta(class_bigrams, right_counts).sum(axis=1)
                + _n_log_n_delta(
                    within_class_counts, left_counts + right_counts + self_count
                )
                - _n_log_n_delta(within_class_counts, left_counts)
                - _n_log_n_delta(within_class_counts, right_counts)
                - 2
                * _n_log_n_delta(
                    class_bigrams.sum(axis=1) + left_counts, bigrams[word].sum()
                )
            )
            best_class = RESERVED_CLASSES + gains[RESERVED_CLASSES:].argmax()
            if gains[best_class] > gains[current_class] + min_gain:
                classes[word], has_moved = best_class, True
            update_counts(classes[word], 1)
    return classes


def find_best_classes(
    contexts: np.ndarray, current_classes: np.ndarray, class_bigrams: np.ndarray
) -> np.ndarray:
    """Return the best class for each word in a batch, holding all other assignments fixed.

    Each row of `contexts` holds a word's left-context class counts, then its right-context class counts.
    `current_classes` holds the words' assignments, and `class_bigrams` is the class bigram count matrix.
    """
    word_idx, context_idx = np.nonzero(contexts)
    counts = contexts[word_idx, context_idx]
    word_totals = contexts[:, : len(class_bigrams)].sum(axis=1)
    pair_counts = np.vstack([class_bigrams, class_bigrams.T])[context_idx]
    pair_counts[np.arange(len(word_idx)), current_classes[word_idx]] -= counts
    class_totals = np.tile(class_bigrams.sum(axis=1), (len(contexts), 1))
    class_totals[np.arange(len(contexts)), current_classes] -= word_totals
    gains = np.add.reduceat(
        _n_log_n_delta(pair_counts, counts[:, None]),
        np.flatnonzero(np.diff(word_idx, prepend=-1)),
    )
    gains -= 2 * _n_log_n_delta(class_totals, word_totals[:, None])
    return RESERVED_CLASSES + gains[:, RESERVED_CLASSES:].argmax(axis=1)


def count_class_pairs(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
