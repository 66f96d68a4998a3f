"""Linear-chain conditional random fields over the words of a text.

A word is what stands between ASCII white spaces, in lower case. Its features are hashed: the whole word, its first one to
five and last one to four letters, and its letter trigrams, all without the punctuation around it.
Each label scores a word by the sum of its feature weights, and neighbouring labels by a learned
transition. Forward-backward gives every word's probability of every label.

A text is cut into chains of ``CHAIN`` words, so that numpy can step through thousands of chains at
once; every word of a text is in exactly one chain. A word's scores are computed once
per worker and then looked up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from .workers import keep

CHAIN = 64  # words of a chain
BUCKETS = 1 << 18  # hashed features
CACHED_WORDS = 400_000  # words kept per worker; when full, the cache starts afresh
SLICE = 1_500_000  # characters of text tagged at once
_B = np.uint64(0x9E3779B97F4A7C15)
_STRIP = re.compile(r"^[\W\d_]+|[\W\d_]+$")


def text_words(text: str | None) -> list[bytes]:
    """The words of a text, lower-cased, in order."""
    return text.lower().encode("utf-8", "replace").split() if text else []


def word_features(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the words, one word after the other, and where each word's begin.

    Number 0 stands for "no letter": it is the only feature of such words and has no weight.
    """
    cores = [_STRIP.sub("", w.decode("utf-8", "replace")) for w in words]
    cores = [c if c.isalpha() or any(map(str.isalpha, c)) else "" for c in cores]  # signs such as fractions are no letters
    lengths = np.fromiter(map(len, cores), np.int64, len(cores)) + 2
    codes = np.frombuffer("".join([f"^{c}$" for c in cores]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    owner = np.repeat(np.arange(len(cores)), lengths)
    mixed = (codes + np.uint64(1)) * _B
    mixed ^= mixed >> np.uint64(29)
    found, whose = [], []

    def add(kind: int, keys: np.ndarray, of: np.ndarray) -> None:
        keys = (keys + np.uint64(kind)) * _B
        keys ^= keys >> np.uint64(32)
        found.append((keys * _B >> np.uint64(20)) % np.uint64(BUCKETS - 1) + np.uint64(1))
        whose.append(of)

    has = np.flatnonzero(lengths > 2)
    place = (np.arange(len(codes)) - starts[owner]).astype(np.uint64)
    add(1, np.add.reduceat(mixed * (place * np.uint64(2) + np.uint64(1)), starts)[has], has)
    for start, step, kind, sizes in ((starts + 1, 1, 10, range(1, 6)), (ends - 2, -1, 20, range(1, 5))):
        key = np.zeros(len(cores), np.uint64)
        for size in sizes:
            fits = has[lengths[has] - 2 >= size]
            key[fits] = key[fits] * _B + mixed[start[fits] + step * (size - 1)]
            add(kind + size, key[fits], fits)
    if len(codes) > 2:
        inside = np.flatnonzero(place[:-2] + 2 < lengths[owner[:-2]])
        inside = inside[lengths[owner[inside]] > 2]
        add(30, (mixed[inside] * _B + mixed[inside + 1]) * _B + mixed[inside + 2], owner[inside])
    none = np.flatnonzero(lengths == 2)
    found.append(np.zeros(len(none), np.uint64))
    whose.append(none)
    order = np.argsort(np.concatenate(whose), kind="stable")
    counts = np.bincount(np.concatenate(whose), minlength=len(cores))
    return np.concatenate(found)[order].astype(np.int64), np.cumsum(counts) - counts


@dataclass
class ChainModel:
    """Labels, feature weights (``BUCKETS`` x labels), transitions (from, to) and scores of a chain's first label."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    first: np.ndarray


def lay_out(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Where each word of consecutive texts stands when every text starts a new chain; the number of chains."""
    chains = -(-lengths // CHAIN)
    before = np.cumsum(chains) - chains
    shift = np.repeat(before * CHAIN - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(int(lengths.sum())) + shift, int(chains.sum())


def forward_backward(scores: np.ndarray, there: np.ndarray, transitions: np.ndarray, first: np.ndarray,
                     pairs: np.ndarray | None = None) -> np.ndarray:
    """Label probabilities of every word: ``scores`` (place, chain, label) are exponentials, ``there`` marks real words.

    ``pairs`` collects the expected number of each transition, if given.
    """
    steps, chains, labels = scores.shape
    forward = np.empty_like(scores)
    now = scores[0] * first
    forward[0] = now = now / now.sum(1, keepdims=True)
    for i in range(1, steps):
        now = (now @ transitions) * scores[i]
        now /= now.sum(1, keepdims=True)
        forward[i] = now
    back = np.ones((chains, labels), scores.dtype)
    out = np.empty_like(scores)
    for i in range(steps - 1, -1, -1):
        joint = forward[i] * back
        total = joint.sum(1, keepdims=True)
        out[i] = joint / total
        if i:
            right = scores[i] * back
            if pairs is not None:
                both = forward[i - 1] @ transitions
                scale = there[i][:, None] / np.maximum((both * right).sum(1, keepdims=True), 1e-30)
                pairs += (forward[i - 1].T @ (right * scale)) * transitions
            back = right @ transitions.T
            back /= back.sum(1, keepdims=True)
            back[~there[i]] = 1.0 / labels
    return out


def fit(texts: Sequence[tuple[list[bytes], np.ndarray]], labels: list[str], epochs: int = 4, rate: float = 0.2,
        decay: float = 1e-6, splice: float = 0.0, chains_at_once: int = 512, seed: int = 7) -> ChainModel:
    """Maximise the likelihood of labelled words by stochastic gradients (AdaGrad).

    ``texts`` holds each text's words and label numbers. ``splice`` is the share of chains whose
    second half is exchanged with another's, so that transitions between labels occur in the data.
    """
    count, rng = len(labels), np.random.default_rng(seed)
    weights = np.zeros((BUCKETS, count), np.float32)
    model = ChainModel(labels, weights, np.zeros((count, count)), np.zeros(count))
    numbers: dict[bytes, int] = {}
    flat = np.array([numbers.setdefault(w, len(numbers)) for words, _ in texts for w in words], np.int64)
    if not len(flat):
        return model
    places, chains = lay_out(np.array([len(words) for words, _ in texts], np.int64))
    words = np.full(chains * CHAIN, -1, np.int64)
    words[places] = flat
    gold = np.zeros(chains * CHAIN, np.int64)
    gold[places] = np.concatenate([tags for _, tags in texts])
    words, gold = words.reshape(chains, CHAIN), gold.reshape(chains, CHAIN)
    if splice and chains > 1:
        some = rng.permutation(np.flatnonzero((words >= 0).all(1)))[: int(chains * splice)]
        words[some, CHAIN // 2:], gold[some, CHAIN // 2:] = (x[np.roll(some, 1), CHAIN // 2:] for x in (words, gold))
    features, begins = word_features(list(numbers))
    sizes = np.diff(np.append(begins, len(features)))
    grown, moved, opened = np.full((BUCKETS, count), 1e-4, np.float32), np.full((count, count), 1e-2), np.full(count, 1e-2)
    for _ in range(epochs):
        order = rng.permutation(chains)
        for at in range(0, chains, chains_at_once):
            part = order[at:at + chains_at_once]
            seq, tags = words[part].T, gold[part].T
            there = seq >= 0
            used, local = np.unique(seq, return_inverse=True)
            local = local.reshape(seq.shape)
            if used[0] < 0:
                used, local = used[1:], local - 1
            size = sizes[used]
            ends = np.cumsum(size)
            index = features[np.arange(ends[-1]) + np.repeat(begins[used] - (ends - size), size)]
            unary = np.add.reduceat(weights[index], ends - size)
            unary = np.exp(unary - unary.max(1, keepdims=True)) + 1e-12
            scores = np.where(there[..., None], unary[local], 1.0).astype(np.float64)
            pairs = np.zeros((count, count))
            likely = forward_backward(scores, there, np.exp(model.transitions), np.exp(model.first), pairs)
            error = (np.eye(count)[tags] - likely) * there[..., None]
            by_word = np.stack([np.bincount(local[there], error[..., k][there], len(used)) for k in range(count)], 1)
            touched, inverse = np.unique(index, return_inverse=True)
            step = np.stack([np.bincount(inverse, np.repeat(by_word[:, k], size), len(touched)) for k in range(count)], 1)
            step = (step / len(part) - decay * weights[touched]).astype(np.float32)
            step[touched == 0] = 0
            grown[touched] += step ** 2
            weights[touched] += rate * step / np.sqrt(grown[touched])
            both = there[1:] & there[:-1]
            seen = np.bincount((tags[:-1] * count + tags[1:])[both], minlength=count * count).reshape(count, count)
            step = (seen - pairs) / len(part) - 1e-3 * model.transitions
            moved += step ** 2
            model.transitions += rate * step / np.sqrt(moved)
            step = error[0].sum(0) / len(part)
            opened += step ** 2
            model.first += rate * step / np.sqrt(opened)
    return model


class Tagger(dict):
    """Tags texts with one model; maps each word seen so far to its row of scores."""

    def __init__(self, model: ChainModel):
        super().__init__()
        self.model = model
        self.transitions = np.exp(model.transitions).astype(np.float32)
        self.first = np.exp(model.first).astype(np.float32)
        self.new: list[bytes] = []
        self.reset()

    def reset(self) -> None:
        """Forget all words; row 0 stands for places without a word."""
        self.clear()
        self.scores = np.ones((1, len(self.model.labels)), np.float32)
        self.letters = np.zeros(1, bool)
        self.filled = 1

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = row = self.filled + len(self.new) - 1
        return row

    def learn_new(self) -> None:
        """Compute the scores of the words met since the last call."""
        if not self.new:
            return
        index, begins = word_features(self.new)
        unary = np.add.reduceat(self.model.weights[index], begins)
        end = self.filled + len(self.new)
        if end > len(self.scores):
            room = max(end, 2 * len(self.scores))
            self.scores = np.resize(self.scores, (room, self.scores.shape[1]))
            self.letters = np.resize(self.letters, room)
        self.scores[self.filled:end] = np.exp(unary - unary.max(1, keepdims=True)) + 1e-12
        self.letters[self.filled:end] = index[begins] > 0
        self.filled = end
        self.new = []

    def tag(self, texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For consecutive slices of the texts: words per text, label probabilities of all words, whether a word has letters."""
        at = 0
        while at < len(texts):
            end, characters = at, 0
            while end < len(texts) and (end == at or characters < SLICE):
                characters += len(texts[end] or "")
                end += 1
            if self.filled > CACHED_WORDS:
                self.reset()
            rows = [list(map(self.__getitem__, text_words(t))) for t in texts[at:end]]
            self.learn_new()
            lengths = np.fromiter(map(len, rows), np.int64, len(rows))
            flat = np.fromiter((r for row in rows for r in row), np.int64, int(lengths.sum()))
            places, chains = lay_out(lengths)
            if chains:
                laid = np.zeros(chains * CHAIN, np.int64)
                laid[places] = flat
                laid = np.ascontiguousarray(laid.reshape(chains, CHAIN).T)
                likely = forward_backward(self.scores[laid], laid > 0, self.transitions, self.first)
                likely = likely.transpose(1, 0, 2).reshape(chains * CHAIN, -1)[places]
            else:
                likely = np.zeros((0, len(self.model.labels)), np.float32)
            yield lengths, likely, self.letters[flat]
            at = end


def worker_tagger(key: str, model: ChainModel) -> Tagger:
    """This worker's tagger of the model that ``key`` names, with the words that it has met."""
    return keep(key, lambda: Tagger(model))
