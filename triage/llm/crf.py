"""A linear-chain conditional random field over the words of texts, on NumPy arrays.

All messages of a block of texts are passed at once: the word sequence is cut into
equal rows, the products of each row's transfer matrices link the rows, and then
every row is filled in side by side.  Results equal those of a word-by-word pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from triage.llm.hashing import Words

AFFIX_BYTES = (1, 2, 3, 4)
GRAM_BYTES = 3


@dataclass
class Model:
    """Weights of hashed word features by label, and log weights of label pairs and first labels."""

    labels: list[str]
    emissions: np.ndarray
    transitions: np.ndarray
    starts: np.ndarray


def word_features(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of each word.

    Returns those that every word has once (the word itself, for a lexicon, its
    prefixes and suffixes; one row each), those of its character n-grams, and
    where each word's n-grams begin.
    """
    starts, ends = words.starts, words.ends
    kinds = [words.hashes]
    for n in AFFIX_BYTES:
        kinds += [words.spans(starts, np.minimum(starts + n, ends)) * np.uint64(2 * n + 1),
                  words.spans(np.maximum(ends - n, starts), ends) * np.uint64(2 * n + 101)]
    grams = np.maximum(ends - starts - GRAM_BYTES + 1, 1)
    first = np.concatenate([[0], np.cumsum(grams)])
    at = np.repeat(starts - first[:-1], grams) + np.arange(first[-1])
    inner = words.spans(at, np.minimum(at + GRAM_BYTES, len(words.buffer))) * np.uint64(1001)
    top = np.uint64(64 - int(buckets).bit_length() + 1)
    return (np.stack(kinds) >> top).astype(np.int64), (inner >> top).astype(np.int64), first[:-1]


def emissions(model: Model, fixed: np.ndarray, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.add.reduceat(model.emissions[grams], first, axis=0)
    for row in fixed:
        total += model.emissions[row]
    return total


def posteriors(model: Model, scores: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word by forward-backward, and the expected label pairs.

    ``begins`` marks the first word of each text.
    """
    n, labels = scores.shape
    width = max(1, int(np.sqrt(n)))
    rows = -(-n // width)
    transfer = np.ones((rows * width, labels, labels))
    inner = np.exp(model.transitions - model.transitions.max())
    start = np.exp(model.starts - model.starts.max())
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    transfer[:n] = np.where(begins[:, None, None], start, inner) * local[:, None, :]
    transfer = transfer.reshape(rows, width, labels, labels)

    whole = transfer[:, 0]
    for j in range(1, width):
        whole = whole @ transfer[:, j]
        whole = whole / whole.sum(axis=(1, 2), keepdims=True)
    into = np.full((rows, labels), 1 / labels)
    back = np.full((rows, labels), 1 / labels)
    for r in range(1, rows):
        into[r] = into[r - 1] @ whole[r - 1]
        into[r] /= into[r].sum()
        back[rows - 1 - r] = whole[rows - r] @ back[rows - r]
        back[rows - 1 - r] /= back[rows - 1 - r].sum()

    forward = np.empty((rows, width, labels))
    backward = np.empty((rows, width, labels))
    left, right = into, back
    for j in range(width):
        left = np.einsum("ri,rij->rj", left, transfer[:, j])
        left = left / left.sum(axis=1, keepdims=True)
        forward[:, j] = left
        k = width - 1 - j
        backward[:, k] = right
        right = np.einsum("rij,rj->ri", transfer[:, k], right)
        right = right / right.sum(axis=1, keepdims=True)
    forward, backward = forward.reshape(-1, labels)[:n], backward.reshape(-1, labels)[:n]
    chances = forward * backward
    chances /= chances.sum(axis=1, keepdims=True)

    later = np.flatnonzero(~begins)
    later = later[later > 0]
    right = local[later] * backward[later]
    norm = np.einsum("ti,ij,tj->t", forward[later - 1], inner, right)
    pairs = inner * ((forward[later - 1] / norm[:, None]).T @ right)
    return chances, pairs


def train(texts: list[bytes], labels: list[int], names: list[str], buckets: int, epochs: int,
          run_words: int, seed: int) -> Model:
    """Fit a model to texts of one label each, by stochastic gradient ascent on its likelihood.

    The texts are cut into runs of ``run_words`` words on average and dealt anew, so
    that the sequences switch between labels, and transitions are learned from that.
    """
    model = Model(names, np.zeros((buckets, len(names)), dtype=np.float32),
                  np.zeros((len(names), len(names))), np.zeros(len(names)))
    random = np.random.default_rng(seed)
    runs, owners = [], []
    for text, label in zip(texts, labels):
        words = text.split()
        ends = np.cumsum(random.geometric(1 / run_words, size=len(words) // run_words + 1))
        for a, b in zip([0, *ends], [*ends[ends < len(words)], len(words)]):
            runs.append(b" ".join(words[a:b]))
            owners.append(label)
    owners = np.array(owners)
    squares = np.full(model.emissions.shape, 1e-2, dtype=np.float32)
    pair_squares = np.full(model.transitions.shape, 1.0)
    for _ in range(epochs):
        order = random.permutation(len(runs))
        for part in np.array_split(order, max(1, len(order) // 64)):
            words = Words([runs[i] for i in part])
            if not len(words.hashes):
                continue
            truth = np.repeat(owners[part], np.diff(words.bounds))
            begins = np.zeros(len(truth), dtype=bool)
            begins[0] = True
            fixed, grams, first = word_features(words, buckets)
            chances, pairs = posteriors(model, emissions(model, fixed, grams, first), begins)
            wrong = -chances
            wrong[np.arange(len(truth)), truth] += 1
            counts = np.diff(np.append(first, len(grams)))
            spots = np.concatenate([fixed.ravel(), grams])
            errors = np.concatenate([np.tile(wrong, (len(fixed), 1)), np.repeat(wrong, counts, axis=0)])
            used, where = np.unique(spots, return_inverse=True)
            slope = np.stack([np.bincount(where, errors[:, k], len(used)) for k in range(len(names))], axis=1)
            slope = (slope - 1e-3 * model.emissions[used]).astype(np.float32)
            squares[used] += slope ** 2
            model.emissions[used] += 0.1 * slope / np.sqrt(squares[used])
            seen = np.zeros_like(pairs)
            np.add.at(seen, (truth[:-1], truth[1:]), 1)
            slope = seen - pairs - 1e-2 * model.transitions
            pair_squares += slope ** 2
            model.transitions += 0.3 * slope / np.sqrt(pair_squares)
    return model
