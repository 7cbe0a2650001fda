"""Toxicity scores from class-conditional Kneser-Ney word models.

Two word-pair models are fitted on labelled texts, one on toxic and one on
ordinary texts.  Both back off from pairs to the words of their class, and from
there to continuation counts shared by both classes, so an expression that is
rare in either class says little about the class.  A text's evidence is the
difference of its two log-likelihoods per word; a logistic curve, fitted on
texts that the compared models did not see, turns it into a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dealflow.llm.words import ALPHANUMERIC, blocks, lookup, mix

DISCOUNT = 0.75
# Expressions tell the classes apart from this log ratio and this many standard deviations.
LEAST_RATIO = np.log(8.0)
LEAST_SURPRISE = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """Log ratios (toxic over ordinary) of distinctive words and word pairs."""

    words: np.ndarray
    word_ratio: np.ndarray
    pairs: np.ndarray
    pair_ratio: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Difference of the log-likelihoods per word; 0 for texts without words."""
        out = np.zeros(len(texts))
        for block in blocks(texts, ALPHANUMERIC):
            ratio = np.zeros(len(block.hashes))
            pairs = _pair_keys(_previous(block.hashes, block.pointers, 0), block.hashes)
            for keys, ratios, wanted in ((self.words, self.word_ratio, block.hashes), (self.pairs, self.pair_ratio, pairs)):
                at, known = lookup(keys, wanted)
                ratio[known] = ratios[at[known]]
            out[block.first : block.last] = block.sums(ratio) / np.maximum(block.counts, 1)
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * self.evidence(texts) + self.intercept, -50, 50)))


def _previous(values: np.ndarray, pointers: np.ndarray, first) -> np.ndarray:
    """The value of the word before, within each text."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    begins = pointers[:-1]
    out[begins[begins < len(values)]] = first
    return out


def _pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + after)


def _fit_ratios(before: np.ndarray, after: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Fit both models on word pairs; ``before`` is 0 at the start of a text."""
    # A pair counts once for each word that precedes it, so copied passages weigh no more than one.
    earlier = np.concatenate(([0], before[:-1])).astype(np.uint64)
    _, once = np.unique(_pair_keys(_pair_keys(earlier, before), after) ^ toxic.astype(np.uint64), return_index=True)
    before, after, toxic = before[once], after[once], toxic[once]

    words, word_of = np.unique(after, return_inverse=True)
    keys, first, pair_of = np.unique(_pair_keys(before, after), return_index=True, return_inverse=True)
    next_word = word_of[first]
    previous, follows = lookup(words, before[first])
    pair_counts = [np.bincount(pair_of[side], minlength=len(keys)).astype(float) for side in (toxic, ~toxic)]
    word_counts = [np.bincount(next_word[counts > 0], minlength=len(words)).astype(float) for counts in pair_counts]
    shared = sum(word_counts) / max(sum(word_counts).sum(), 1.0)
    word = [_discounted(counts, counts.sum(), np.count_nonzero(counts), shared) for counts in word_counts]
    word_ratio = _distinctive(word, word_counts, [counts.sum() * shared for counts in word_counts])

    pair, expected = [], []
    for counts, lower in zip(pair_counts, word):
        history = np.bincount(previous, counts, len(words))[previous]
        kinds = np.bincount(previous, counts > 0, len(words))[previous]
        pair.append(_discounted(counts, history, kinds, lower[next_word]))
        expected.append(history * lower[next_word])
    pair_ratio = np.where(follows, _distinctive(pair, pair_counts, expected), 0.0)
    kept = pair_ratio != 0
    return ToxicityModel(words[word_ratio != 0], word_ratio[word_ratio != 0], keys[kept], pair_ratio[kept])


def _discounted(counts: np.ndarray, total, kinds, lower: np.ndarray) -> np.ndarray:
    """Kneser-Ney probabilities: discounted counts, and the freed weight by ``lower``."""
    seen = np.maximum(total, 1.0)
    freed = np.where(np.asarray(total) > 0, DISCOUNT * kinds / seen, 1.0)
    return np.maximum(counts - DISCOUNT, 0) / seen + freed * lower


def _distinctive(probabilities: list, counts: list, expected: list) -> np.ndarray:
    """Log ratios of the expressions that set the classes apart, 0 for the rest.

    An expression counts as common to both classes, whatever its ratio, unless
    the ratio is large and its toxic count is far from what chance allows.
    """
    ratio = np.log(probabilities[0]) - np.log(probabilities[1])
    surprise = np.abs(counts[0] - expected[0]) / np.sqrt(expected[0] + 1)
    return np.where((np.abs(ratio) > LEAST_RATIO) & (surprise > LEAST_SURPRISE), ratio, 0.0)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a slightly ridged one-variable logistic regression."""
    scale = float(np.std(x)) or 1.0
    design = np.column_stack((x / scale, np.ones(len(x))))
    weights = np.zeros(2)
    ridge = np.diag((1e-2, 1e-4))
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(design @ weights, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge, design.T @ (y - p) - ridge @ weights)
        weights += np.clip(step, -2, 2)
    return float(weights[0] / scale), float(weights[1])


def fit_toxicity(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Fit the two models and the curve on labelled texts.

    The curve is fitted on evidence from two models that each saw only the
    other half of the texts.  With no labelled text of one class, every score
    is that of the class at hand, or 0 without any.
    """
    toxic = np.asarray(toxic, bool)
    before, after, text_of = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in blocks(texts, ALPHANUMERIC):
        before.append(_previous(block.hashes, block.pointers, 0))
        after.append(block.hashes)
        text_of.append(np.repeat(np.arange(block.first, block.last), block.counts))
    before, after, text_of = map(np.concatenate, (before, after, text_of))
    model = _fit_ratios(before, after, toxic[text_of])
    if toxic.all() or not toxic.any():
        return ToxicityModel(*_fields(model), 0.0, 50.0 if toxic.any() else -50.0)
    fold = np.zeros(len(texts), np.int64)
    for label in (True, False):
        fold[toxic == label] = np.arange(np.count_nonzero(toxic == label)) % 2
    evidence = np.zeros(len(texts))
    for side in (0, 1):
        rows = fold[text_of] != side
        half = _fit_ratios(before[rows], after[rows], toxic[text_of[rows]])
        chosen = np.flatnonzero(fold == side)
        evidence[chosen] = half.evidence(texts.take(pa.array(chosen)))
    return ToxicityModel(*_fields(model), *_logistic(evidence, toxic.astype(float)))


def _fields(model: ToxicityModel) -> tuple[np.ndarray, ...]:
    return model.words, model.word_ratio, model.pairs, model.pair_ratio
