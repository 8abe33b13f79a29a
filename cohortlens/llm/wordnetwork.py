"""A log-bilinear network over words, trained by noise-contrastive estimation.

The network predicts each word from the two before it.  Frequent words have
vectors of their own, as context and as prediction; the rare words of a class
(words with like endings) share theirs.  A word's probability is that of its
class, times that of the word among its class, so exact normalisation takes
two short sums instead of one over the whole vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

CLASS_BITS = 6
CLASSES = 1 << CLASS_BITS
END = CLASSES - 1  # the class of the end of a text, which also stands before its start
WIDTH = 24
NOISE = 64.0
RATE = 0.15
BATCH = 1024
ROUND = 1 << 16
VECTOR = np.dtype((np.void, 4 * WIDTH))
CELLS = 30_000  # scores worked out at once, few enough to stay in a processor's cache


class Vocabulary:
    """Items that the network tells apart: for each class its rare words as one, then its frequent words.

    The last ``CLASS_BITS`` bits of a word's key are its class.
    """

    def __init__(self, frequent: np.ndarray) -> None:
        rare = np.arange(CLASSES, dtype=np.uint64) << np.uint64(64 - CLASS_BITS)
        self.codes = np.unique(np.concatenate([rare, self._codes(frequent)]))
        self.first = np.append(np.searchsorted(self.codes, rare), len(self.codes))
        self.kind = np.repeat(np.arange(CLASSES), np.diff(self.first))
        self.end = int(self.first[END])

    @staticmethod
    def _codes(keys: np.ndarray) -> np.ndarray:
        return keys << np.uint64(64 - CLASS_BITS) | keys >> np.uint64(CLASS_BITS)

    def __len__(self) -> int:
        return len(self.codes)

    def items(self, keys: np.ndarray) -> np.ndarray:
        """The item of each word; a word that is not frequent is its class's first."""
        codes = self._codes(keys)
        at = np.searchsorted(self.codes, codes, side="right") - 1
        return np.where(self.codes[at] == codes, at, self.first[(keys % np.uint64(CLASSES)).astype(np.int64)])


@dataclass
class Network:
    """Context vectors by position, and vectors and biases of classes and items."""

    near: np.ndarray
    far: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    items: np.ndarray
    item_bias: np.ndarray

    @classmethod
    def start(cls, vocabulary: Vocabulary, counts: np.ndarray, seed: int = 11) -> Network:
        """Small random vectors, and the biases of a unigram model of the items' counts."""
        rng = np.random.default_rng(seed)
        draw = lambda n: rng.normal(0, 0.1, (n, WIDTH)).astype(np.float32)
        by_class = np.add.reduceat(counts + 0.5, vocabulary.first[:-1])
        own = np.log((counts + 0.5) / by_class[vocabulary.kind])
        n = len(vocabulary)
        return cls(draw(n), draw(n), draw(CLASSES), np.log(by_class / by_class.sum()).astype(np.float32),
                   draw(n), own.astype(np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def flat(self) -> np.ndarray:
        """All numbers of the network, one array after the other."""
        return np.concatenate([a.ravel() for a in self.arrays()])

    def like(self, flat: np.ndarray) -> Network:
        """A network of this shape with the numbers of ``flat``."""
        ends = np.cumsum([a.size for a in self.arrays()])
        return Network(*(x.reshape(a.shape) for a, x in zip(self.arrays(), np.split(flat, ends[:-1]))))

    def log_probabilities(self, vocabulary: Vocabulary, far: np.ndarray, near: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Natural log of P(item | item before last, last item) for many places, normalised.

        Each distinct context and each distinct choice is worked out once.
        """
        codes, back = np.unique(_codes(len(vocabulary), far, near, item), return_inverse=True)
        contexts, item = np.divmod(codes, len(vocabulary))
        far, near = np.divmod(contexts, len(vocabulary))
        kind = vocabulary.kind[item]
        out = self._choices(far, near, kind, self.classes, self.class_bias)
        for c, at in _by_class(kind):
            own = slice(vocabulary.first[c], vocabulary.first[c + 1])
            if own.stop - own.start > 1:
                out[at] += self._choices(far[at], near[at], item[at] - own.start, self.items[own], self.item_bias[own])
        return out[back]

    def _choices(self, far: np.ndarray, near: np.ndarray, chosen: np.ndarray, vectors: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """Log probability of each choice among ``vectors``; equal contexts that follow each other are worked out once."""
        new = np.append(True, (np.diff(far) != 0) | (np.diff(near) != 0))[:len(far)]
        first, out = np.append(np.flatnonzero(new), len(far)), np.empty(len(far))
        table = np.vstack([vectors.T, bias])
        for cut in _cuts(len(first) - 1, len(vectors)):
            heads = first[cut.start:cut.stop + 1]
            span, rows = slice(heads[0], heads[-1]), heads[:-1]
            context = self.near.take(near[rows], axis=0)
            context += self.far.take(far[rows], axis=0)
            scores = _columns(context).T @ table
            row = np.cumsum(new[span]) - 1
            out[span] = scores[row, chosen[span]] - _log_sums(scores)[row]
        return out


def _codes(n: int, far: np.ndarray, near: np.ndarray, item: np.ndarray) -> np.ndarray:
    """One number for each combination of three of ``n`` items."""
    return (far * n + near) * n + item


def _cuts(rows: int, columns: int):
    """Slices of ``rows`` rows that have about ``CELLS`` scores each."""
    size = max(1, CELLS // columns)
    return (slice(a, a + size) for a in range(0, rows, size))


def _columns(vectors: np.ndarray) -> np.ndarray:
    """The vectors as columns, over a last row of ones that stands for the bias, so that each product covers it."""
    out = np.ones((vectors.shape[1] + 1, len(vectors)), np.float32)
    out[:-1] = vectors.T
    return out


def _log_sums(scores: np.ndarray) -> np.ndarray:
    """Log of the sum of the exponentials in each row."""
    with np.errstate(over="ignore"):
        sums = np.exp(scores).sum(axis=1)
    if 1e-30 < sums.min() and sums.max() < np.inf:
        return np.log(sums)
    # Too large or too small for single precision as they are.
    top = scores.max(axis=1)
    return top + np.log(np.exp(scores - top[:, None]).sum(axis=1))


def _sums_by_row(rows: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``rows`` and the sum of the vectors of each; the vectors repeat until every row has one."""
    ordered = np.sort(rows)
    found = ordered[np.append(True, ordered[1:] != ordered[:-1])]
    place = np.empty(found[-1] + 1, np.int64)
    place[found] = np.arange(len(found))
    # Complex numbers add two columns at a time.
    pairs = vectors.view(np.complex64)
    cells = np.arange(len(found) * pairs.shape[1]).reshape(len(found), -1)
    sums = np.zeros(cells.size, np.complex64)
    for a in range(0, len(rows), len(pairs)):
        np.add.at(sums, cells.take(place[rows[a:a + len(pairs)]], axis=0).ravel(), pairs.ravel())
    return found, sums.view(np.float32).reshape(len(found), -1)


def _by_class(kind: np.ndarray):
    order = np.argsort(kind.astype(np.uint8), kind="stable")
    edges = np.searchsorted(kind[order], np.arange(CLASSES + 1))
    for c in np.flatnonzero(np.diff(edges)):
        yield c, order[edges[c]:edges[c + 1]]


class Trainer:
    """Follows the noise-contrastive gradient over batches of (item before last, last item, item).

    The noise follows the unigram model in the network's first biases.  Its
    side of the objective is summed over all classes, or all items of a class,
    instead of drawn at random, so training is deterministic.
    """

    def __init__(self, vocabulary: Vocabulary, network: Network, noise: Network) -> None:
        self.vocabulary = vocabulary
        flat = network.flat()
        self.network = network.like(flat)
        self.noise = noise
        near, far, *outputs = self.network.arrays()
        # Vectors of last words, then of words before last: both tables as one, on the network's own numbers.
        self.arrays = [flat[:near.size + far.size].reshape(-1, WIDTH), *outputs]
        self.squares = [np.full(len(a), 1e-3, np.float32) for a in self.arrays]

    def learn(self, far: np.ndarray, near: np.ndarray, item: np.ndarray) -> None:
        net, words, noise = self.network, self.vocabulary, self.noise
        order = np.random.default_rng(len(item)).permutation(len(item))
        for a in range(0, len(item), ROUND):
            part = order[a:a + ROUND]
            kind = words.kind[item[part]]
            for b in range(0, len(part), BATCH):
                rows = part[b:b + BATCH]
                self._step(far[rows], near[rows], kind[b:b + BATCH], 1, slice(None), noise.class_bias)
            for c, at in _by_class(kind):
                own = slice(words.first[c], words.first[c + 1])
                if own.stop - own.start > 1:
                    rows = part[at]
                    self._step(far[rows], near[rows], item[rows] - own.start, 3, own, noise.item_bias[own])

    def _step(self, far: np.ndarray, near: np.ndarray, target: np.ndarray, table: int, own: slice, log_noise: np.ndarray) -> None:
        """One batch of choices among the rows ``own`` of an output table."""
        contexts, vectors, bias = self.arrays[0], self.arrays[table][own], self.arrays[table + 1][own]
        before = far + len(self.vocabulary)
        context = contexts.take(near, axis=0)
        context += contexts.take(before, axis=0)
        context = _columns(context)
        shift = log_noise + np.float32(np.log(NOISE))
        half = -np.exp(shift) / 2
        against, out = np.vstack([vectors.T, bias - shift]) / 2, half[:, None] * vectors
        back, gradient = np.empty((len(target), WIDTH), np.float32), np.zeros((WIDTH + 1, len(vectors)), np.float32)
        place, share = np.arange(len(target)) * len(vectors) + target, 1 / half.take(target)
        keep = 1 - share / 2
        for cut in _cuts(len(target), len(vectors)):
            pull = context[:, cut].T @ against
            np.tanh(pull, out=pull)
            pull += 1  # how far noise pushes each score down, in units of ``half``
            every, picked = pull.reshape(-1), place[cut] - cut.start * len(vectors)
            every[picked] = every.take(picked) * keep[cut] + share[cut]
            np.matmul(pull, out, out=back[cut])
            gradient += context[:, cut] @ pull
        gradient *= half
        self._move(table, own, gradient[:WIDTH].T.copy())
        self._move(table + 1, own, gradient[WIDTH])
        self._move(0, *_sums_by_row(np.concatenate([near, before]), back))

    def _move(self, table: int, rows, gradient: np.ndarray) -> None:
        flat = gradient.ndim == 1
        squares = self.squares[table][rows]
        squares += gradient ** 2 if flat else np.einsum("ij,ij->i", gradient, gradient) / np.float32(WIDTH)
        self.squares[table][rows] = squares
        scale = RATE / np.sqrt(squares)
        gradient *= scale if flat else scale[:, None]
        # A vector moves as one value, which is faster than number by number.
        numbers = self.arrays[table] if flat else self.arrays[table].view(VECTOR)
        gradient += numbers[rows].view(np.float32).reshape(gradient.shape)
        numbers[rows] = gradient if flat else gradient.view(VECTOR)
