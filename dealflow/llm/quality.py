"""Text quality from supervised subword embeddings.

Every word, pair of near words and run of three or four bytes within a word
hashes to a vector.  A text is the average of its vectors, and a softmax over two outputs
gives its class.  Vectors and outputs are learned together by stochastic
gradient descent in numpy.  Since a text's output is linear in its vectors, a
fitted model keeps one number per hash bucket, and scoring is an average of
those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dealflow.llm.words import SPACED, Block, blocks, grams, mix

BUCKET_BITS = 17
GRAM_LENGTHS = (3, 4)
# A word is also paired with the words this far before it.  Pairs hash by their
# difference, so all words that repeat an earlier one share a vector.
PAIR_DISTANCES = (1, 2)
DIMENSIONS = 10
STEPS = 12_000
LEARNING_RATE = 1.0

# Unlike words, runs of bytes keep their case.
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each kind of feature, and where each text's features begin."""
    shift = np.uint64(64 - BUCKET_BITS)
    yield (mix(block.hashes) >> shift).astype(np.int64), block.pointers
    for distance in PAIR_DISTANCES:
        earlier = np.concatenate((np.zeros(distance, np.uint64), block.hashes[:-distance]))[: len(block.hashes)]
        for back in range(distance):
            begins = block.pointers[:-1] + back
            earlier[begins[begins < block.pointers[1:]]] = 0
        yield (mix(block.hashes - earlier + np.uint64(distance)) >> shift).astype(np.int64), block.pointers
    for length in GRAM_LENGTHS:
        hashes, at = grams(block, length, SPACED, _CODES)
        yield (hashes >> shift).astype(np.int64), np.searchsorted(at, block.bounds)


@dataclass(frozen=True)
class QualityModel:
    """What each bucket adds to the log odds of good quality."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality; the bias alone decides on empty texts."""
        out = np.zeros(len(texts))
        for block in blocks(texts):
            total = np.zeros(block.last - block.first)
            count = np.zeros(block.last - block.first)
            for buckets, pointers in _features(block):
                total += block.sums(self.weights[buckets], pointers)
                count += np.diff(pointers)
            out[block.first : block.last] = total / np.maximum(count, 1)
        return 1.0 / (1.0 + np.exp(-np.clip(out + self.bias, -50, 50)))


def fit_quality(texts: pa.Array, good: np.ndarray, seed: int = 11) -> QualityModel:
    """Learn from labelled texts; reruns on the same texts give the same model."""
    good = np.asarray(good, bool).astype(int)
    bags = []
    for block in blocks(texts):
        kinds = list(_features(block))
        for i in range(block.last - block.first):
            own = np.concatenate([buckets[pointers[i] : pointers[i + 1]] for buckets, pointers in kinds])
            buckets, counts = np.unique(own, return_counts=True)
            bags.append((buckets.astype(np.int32), (counts / max(len(own), 1)).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    outputs = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.zeros(2, np.float32)
    order = [random.permutation(len(bags)) for _ in range(-(-STEPS // max(len(bags), 1)))] if bags else []
    for step, i in enumerate(np.concatenate(order)[:STEPS] if order else []):
        rate = LEARNING_RATE * (1 - step / STEPS)
        buckets, shares = bags[i]
        rows = vectors[buckets]
        hidden = shares @ rows
        logits = hidden @ outputs + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[good[i]] -= 1
        back = outputs @ error
        outputs -= 0.1 * rate * np.outer(hidden, error)
        bias -= 0.01 * rate * error
        # All vectors of a text move alike, each as often as it occurs.
        vectors[buckets] = rows - rate * np.sqrt(shares)[:, None] * back
    return QualityModel(vectors @ (outputs[:, 1] - outputs[:, 0]), float(bias[1] - bias[0]))
