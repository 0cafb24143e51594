"""A small convolutional text classifier in numpy."""

from __future__ import annotations

import re
import zlib

import numpy as np

WORD = re.compile(r"\w+")
SLOTS = 1 << 15
STEM = 4
WIDTHS = (1, 2, 3)
# Rows without a vector that follow each text, so that no filter reaches into the next one.
GAP = max(WIDTHS)
NO_WORD = 2 * SLOTS


class WordSlots(dict):
    """The hashed embedding rows of a word: one for the word, one for its first letters, packed in one number."""

    LIMIT = 400_000

    def __missing__(self, word: str) -> int:
        packed = zlib.crc32(word.encode()) % SLOTS << 16 | zlib.crc32(word[:STEM].encode()) % SLOTS
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = packed
        return packed

    def of(self, text: str) -> np.ndarray:
        return np.array([self[w] for w in WORD.findall(text.lower())], np.int32)


def laid_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both embedding rows of all words in one run with gaps, and where each text starts."""
    gap = np.full(GAP, -1, np.int32)
    packed = np.concatenate([part for t in texts for part in (t, gap)])
    starts = np.cumsum([0] + [len(t) + GAP for t in texts[:-1]])
    blank = packed < 0
    return np.where(blank, NO_WORD, packed >> 16), np.where(blank, NO_WORD, (packed & 0xFFFF) + SLOTS), starts


class TextCnn:
    """Hashed word embeddings, filters of several widths, max pooling over the text, and a logistic output."""

    def __init__(self, size: int = 16, filters: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.filters = filters
        self.vectors = rng.normal(0, 0.1, (2 * SLOTS + 1, size)).astype(np.float32)
        self.vectors[NO_WORD] = 0
        # For each width and place in the window, a matrix from embedding to filters.
        self.kernels = [rng.normal(0, 0.3, (w, size, filters)).astype(np.float32) for w in WIDTHS]
        self.offsets = np.zeros(len(WIDTHS) * filters, np.float32)
        self.weights = rng.normal(0, 0.3, len(WIDTHS) * filters).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def start_from_counts(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """Let the first filter see how much more often a word's slots occur in texts of label 1, in standard errors.

        With few texts to learn from, this points the training to the words that matter.
        """
        word, stem = (np.zeros((2, SLOTS)) for _ in range(2))
        for text, label in zip(texts, labels, strict=True):
            for table, slots in ((word, text >> 16), (stem, text & 0xFFFF)):
                table[int(label), np.unique(slots)] += 1
        sizes = np.array([[len(labels) - labels.sum()], [labels.sum()]])
        for table, first in ((word, 0), (stem, SLOTS)):
            share = (table.sum(0) + 1) / (len(labels) + 2)
            gap = table[1] / sizes[1] - table[0] / sizes[0]
            self.vectors[first:first + SLOTS, 0] = 0.1 * gap / np.sqrt(share * (1 - share) * (1 / sizes).sum())
        self.kernels[0][0, :, 0] = np.eye(self.vectors.shape[1])[0]
        self.weights[0] = 1

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.05,
            seed: int = 7) -> TextCnn:
        """Minimise the log loss with Adagrad over random batches of whole texts."""
        rng = np.random.default_rng(seed)
        self.start_from_counts(texts, labels)
        parts = [self.vectors, *self.kernels, self.offsets, self.weights, self.bias]
        squares = [np.full(p.shape, 1e-6, np.float32) for p in parts]

        def step(i: int, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
            squares[i][rows] += gradient ** 2
            parts[i][rows] -= rate * gradient / np.sqrt(squares[i][rows])

        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                word, stem, starts = laid_out([texts[i] for i in chosen])
                x = self.vectors[word] + self.vectors[stem]
                peaks, tops = [], []
                for kernel in self.kernels:
                    scores = sum(x[j:len(x) - GAP + 1 + j] @ kernel[j] for j in range(len(kernel)))
                    ends = np.append(starts[1:], len(x)) - GAP + 1
                    peak = np.array([a + scores[a:b].argmax(0) for a, b in zip(starts, ends, strict=True)])
                    peaks.append(peak)
                    tops.append(np.take_along_axis(scores, peak, 0))
                pooled = np.maximum(np.concatenate(tops, 1) + self.offsets, 0)
                error = (1 / (1 + np.exp(-(pooled @ self.weights + self.bias))) - labels[chosen]) / len(chosen)
                back = error[:, None] * self.weights * (pooled > 0)
                rows, slopes = [], []
                for k, (kernel, peak) in enumerate(zip(self.kernels, peaks, strict=True)):
                    own = back[:, k * self.filters:(k + 1) * self.filters]
                    change = np.empty_like(kernel)
                    for j in range(len(kernel)):
                        change[j] = np.einsum("dfe,df->ef", x[peak + j], own)
                        slope = (own[..., None] * kernel[j].T).reshape(-1, x.shape[1])
                        for ids in (word, stem):
                            rows.append(ids[peak + j].ravel())
                            slopes.append(slope)
                    step(1 + k, change)
                touched, place = np.unique(np.concatenate(rows), return_inverse=True)
                gradient = np.zeros((len(touched), x.shape[1]), np.float32)
                np.add.at(gradient, place, np.concatenate(slopes))
                gradient[touched == NO_WORD] = 0
                step(0, gradient, touched)
                step(len(parts) - 3, back.sum(0))
                step(len(parts) - 2, error @ pooled)
                step(len(parts) - 1, error.sum(keepdims=True))
        return self

    def logits(self, texts: list[np.ndarray], at_once: int = 1 << 16) -> np.ndarray:
        """The output before the logistic function. Long texts are pooled piece by piece, and whole."""
        pieces = [(i, t[a:a + at_once + GAP - 1]) for i, t in enumerate(texts) for a in range(0, len(t) or 1, at_once)]
        tops = np.full((len(texts), len(self.weights)), -np.inf, np.float32)
        group: list[tuple[int, np.ndarray]] = []
        size = 0
        for n, piece in enumerate(pieces, 1):
            group.append(piece)
            size += len(piece[1])
            if size >= at_once or n == len(pieces):
                word, stem, starts = laid_out([t for _, t in group])
                x = self.vectors[word] + self.vectors[stem]
                scores = np.concatenate([sum(x[j:len(x) - GAP + 1 + j] @ kernel[j] for j in range(len(kernel)))
                                         for kernel in self.kernels], 1)
                np.maximum.at(tops, [i for i, _ in group], np.maximum.reduceat(scores, starts, 0))
                group, size = [], 0
        return np.maximum(tops + self.offsets, 0) @ self.weights + self.bias if texts else np.zeros(0, np.float32)
