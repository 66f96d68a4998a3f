"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs, and decoding.

A word starts as single characters. The leaves of the tree hold the merge rank of each pair of
neighbours; every node above holds the lowest of its children, so the root is the lowest rank of all, and
walking down to its first occurrence gives the leftmost pair that has it. Merging that pair changes three
leaves, each updated in logarithmic time, until no pair merges: O(n log n) for a
word of n characters, however long it is. Nodes have 16 children, so an everyday word is a single node.

Results equal those of the tokenizers library for files with an end-of-word suffix, a pre-tokenizer that
drops white space, and no decoder (decoded tokens are then joined by blanks).
"""

from __future__ import annotations

import hashlib
import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .tokens import WordEncoder, broadcast_tokenizer, worker_encoder

NEVER = 1 << 60  # stands for a pair that does not merge
FAN = 16  # children of a node


class PairTree:
    """The leftmost lowest of a row of ranks, with logarithmic updates."""

    def __init__(self, ranks: list[int]):
        self.levels = [ranks]
        while len(ranks) > FAN:
            ranks = [min(ranks[i:i + FAN]) for i in range(0, len(ranks), FAN)]
            self.levels.append(ranks)

    def lowest(self) -> tuple[int, int]:
        """The lowest rank and its leftmost position."""
        top = self.levels[-1]
        rank = min(top)
        at = top.index(rank)
        for level in self.levels[-2::-1]:
            at = level.index(rank, at * FAN)
        return rank, at

    def update(self, at: int, rank: int) -> None:
        levels = self.levels
        levels[0][at] = rank
        for below, above in zip(levels, levels[1:]):
            at //= FAN
            lowest = min(below[at * FAN:at * FAN + FAN])
            if above[at] == lowest:
                return
            above[at] = lowest


class SegmentTreeBpe(WordEncoder):
    """Encoder and decoder for one tokenizer file (its JSON text)."""

    def __init__(self, spec: str):
        super().__init__(spec)
        model = json.loads(spec)["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # rank and merged id in one number, so that the lowest number has the lowest rank
        self.merges = {(vocab[a], vocab[b]): rank << 20 | vocab[a + b] for rank, (a, b) in enumerate(pairs)}
        self.inner = [vocab[c] for c in self.characters]
        self.last = [vocab[c + suffix] for c in self.characters]
        names = {i: token for token, i in (vocab | self.special).items()}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]

    def merge(self, word: bytes) -> list[int]:
        ids = [self.inner[b] for b in word]
        ids[-1] = self.last[word[-1]]
        count = len(ids)
        if count == 1:
            return ids
        rank_of = self.merges.get
        tree = PairTree([rank_of(pair, NEVER) for pair in zip(ids, ids[1:])])
        following, previous = list(range(1, count + 1)), list(range(-1, count - 1))
        lowest, update = tree.lowest, tree.update
        while True:
            rank, at = lowest()
            if rank == NEVER:
                return [i for i in ids if i >= 0]
            gone = following[at]
            ids[at] = rank & 0xFFFFF
            ids[gone] = -1
            after = following[at] = following[gone]
            if after < count:
                update(gone, NEVER)
                previous[after] = at
                update(at, rank_of((ids[at], ids[after]), NEVER))
            else:
                update(at, NEVER)
            before = previous[at]
            if before >= 0:
                update(before, rank_of((ids[before], ids[at]), NEVER))

    def decode(self, ids: bytes) -> bytes:
        """The tokens of the ids, joined by blanks, in UTF-8."""
        return b" ".join(map(self.names.__getitem__, memoryview(ids).cast("I")))


def encode_texts(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 keep_ids: bool = False) -> DataFrame:
    """Encode each whole text, decode it again, and describe both.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the decoded text in UTF-8); with ``keep_ids`` also
    ``ids`` and ``decoded`` themselves. A null or empty text has no ids and decodes to an
    empty text. Repeated rows stay repeated; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spec = broadcast_tokenizer(spark, tokenizer)
    fields = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    if keep_ids:
        fields |= {"ids": pa.list_(pa.int64()), "decoded": pa.string()}

    def run(batches):
        bpe = worker_encoder(spec.value, SegmentTreeBpe)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = bpe.text_ids(text.as_py())
                decoded = bpe.decode(ids)
                row = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest())
                rows.append(row + (memoryview(ids).cast("I").tolist(), decoded.decode()) if keep_ids else row)
            columns = zip(*rows) if rows else [[]] * len(fields)
            arrays = [pa.array(column, kind) for column, kind in zip(columns, fields.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["key", *fields])

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<long>, decoded string" if keep_ids else ""
    return rows.mapInArrow(run, schema).withColumnRenamed("key", id_col)
