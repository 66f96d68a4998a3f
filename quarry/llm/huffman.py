"""Token files: the ids of all documents, Huffman-coded, in blocks that decode on their own.

Frequent ids get short codes. Code lengths come from the counts over all documents and are limited, so that one table
lookup decodes an id; the code is canonical, so the lengths alone define it. A token
file is a folder:

``codes``
    ``token``, ``bits``: the code length of each id that occurs.
``blocks``
    Parquet files in ascending order of document id. A row is a block of whole documents: ``part`` and ``block``
    (order in the file), ``start`` (ids before it in its part), ``doc_ids``, ``doc_tokens``, ``payload`` (the bit
    stream; each document begins at a whole byte) and ``checkpoints`` (the bit at which every run of up to
    ``CHECKPOINT`` ids of a document begins).

The runs of a block are decoded side by side, one id of each at a time. Parquet carries the blocks, so that any store
that Spark can write holds a token file, and lost tasks are simply written again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .tokens import broadcast_tokenizer, encode_batch, worker_encoder
from .workers import let_go

LONGEST = 18  # bits of a code, at most
CHECKPOINT = 256  # ids between two checkpoints
BLOCK = 1 << 19  # ids after which a block ends with its document
TOGETHER = 1 << 20  # ids coded at once, about
END_ID = 2  # id after each document
BLOCK_SCHEMA = ("part int, block int, start long, doc_ids array<long>, doc_tokens array<long>, payload binary, "
                "checkpoints array<long>")


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Best code length of each symbol within the limit (package-merge); 0 for symbols that do not occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need codes of more than {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    packages, single = np.zeros(0), []
    for _ in range(longest):
        both = np.concatenate([weights, packages])
        ranks = np.argsort(both, kind="stable")
        single.append(ranks < len(weights))
        both = both[ranks][: len(both) // 2 * 2]
        packages = both[::2] + both[1::2]
    take = 2 * len(weights) - 2
    for level in reversed(single):  # the cheapest symbols of each level get one bit more
        symbols = int(level[:take].sum())
        lengths[order[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    codes = np.zeros(len(lengths), np.int64)
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    top = int(lengths.max(initial=0))
    widths = np.int64(1) << (top - lengths[order])
    codes[order] = (np.cumsum(widths) - widths) >> (top - lengths[order])
    return codes


def encoding_table(lengths: np.ndarray) -> np.ndarray:
    """Code and, in the lowest five bits, its length for each symbol."""
    return (canonical_codes(lengths) << 5 | lengths).astype(np.uint32)


def encode_ids(ids: np.ndarray, sizes: np.ndarray, table: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit stream of several documents' ids, and the bit at which each run of ``CHECKPOINT`` ids begins.

    Holds up to 100 million ids: bit positions are 32-bit numbers.
    """
    code = table[ids]
    bits = (code & np.uint32(31)).astype(np.int32)
    ends = np.cumsum(sizes)
    reached = np.zeros(len(ids) + 1, np.int32)
    np.cumsum(bits, out=reached[1:])
    doc_bits = (reached[ends] - reached[ends - sizes]).astype(np.int64)
    doc_bytes = (doc_bits + 7) // 8
    shift = (np.cumsum(doc_bytes) - doc_bytes) * 8 - reached[ends - sizes]
    at = reached[:-1] + np.repeat(shift.astype(np.int32), sizes)
    # a code and its offset in the first byte fit into four bytes
    word = (code >> np.uint32(5)) << (32 - bits - (at & 7)).astype(np.uint32)
    byte = at >> 3
    first = np.flatnonzero(np.diff(byte, prepend=np.int32(-1)))
    byte, word = byte[first], np.add.reduceat(word, first)
    out = np.zeros(int(doc_bytes.sum()) + 4, np.uint8)
    for i in range(4):
        out[byte + i] |= (word >> np.uint32(24 - 8 * i)).astype(np.uint8)
    runs = -(-sizes // CHECKPOINT)
    place = np.arange(int(runs.sum())) - np.repeat(np.cumsum(runs) - runs, runs)
    return out[:-4].tobytes(), at[np.repeat(ends - sizes, runs) + place * CHECKPOINT].astype(np.int64)


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and code length for every value of the next ``LONGEST`` bits."""
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    widths = np.int64(1) << (LONGEST - lengths[order])
    symbols = np.zeros(1 << LONGEST, np.uint32)
    filled = np.repeat(order, widths)
    symbols[: len(filled)] = filled
    return symbols, lengths[symbols]


def decode_ids(payload: bytes, checkpoints: np.ndarray, sizes: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of a block: ``sizes`` ids for each document."""
    symbols, bits = table
    raw = np.frombuffer(payload + bytes(4), np.uint8).astype(np.int64)
    window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    runs = -(-sizes // CHECKPOINT)
    place = np.arange(int(runs.sum())) - np.repeat(np.cumsum(runs) - runs, runs)
    count = np.minimum(CHECKPOINT, np.repeat(sizes, runs) - place * CHECKPOINT)
    to = np.repeat(np.cumsum(sizes) - sizes, runs) + place * CHECKPOINT
    order = np.argsort(-count, kind="stable")
    at, to, count = np.asarray(checkpoints, np.int64)[order], to[order], count[order]
    out = np.empty(int(sizes.sum()), np.uint32)
    active = np.searchsorted(-count, -np.arange(CHECKPOINT), side="left")  # runs with more than i ids
    for i, live in enumerate(active.tolist()):
        if not live:
            break
        here = at[:live]
        value = window[here >> 3] >> (32 - LONGEST - (here & 7)) & ((1 << LONGEST) - 1)
        out[to[:live] + i] = symbols[value]
        at[:live] += bits[value]
    return out


def count_ids(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs; one row per id and task reaches the shuffle, one per id the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                ids = b"".join(batch.column(0).slice(at, 1000).to_pylist())
                total += np.bincount(np.frombuffer(ids, np.uint16), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])

    counts = np.zeros(vocabulary, np.int64)
    for row in encoded.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():
        counts[row["token"]] = row["n"]
    return counts


def write_token_file(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID,
                     id_col: str = "doc_id", text_col: str = "text", parts: int | None = None) -> None:
    """Encode the texts and write their ids as a token file into the new folder ``path``.

    A null or empty text has only ``end_id``. Ids of documents are whole numbers without nulls. ``path`` also keeps the
    ids before coding, in ``ids``, from which lost tasks start again.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary, spec = 1 << 16, broadcast_tokenizer(spark, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(spec.value)
        for batch in batches:
            at = 0
            for ids, counts in encode_batch(encoder, batch.column(1)):
                if len(ids) and int(ids.max()) >= vocabulary:
                    raise ValueError("token files hold ids below 65,536")
                ended = np.insert(ids.astype(np.uint16), np.cumsum(counts), end_id)
                bounds = np.concatenate([[0], np.cumsum(counts + 1)])
                held = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(bounds * 2), pa.py_buffer(ended)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(counts)), pa.array(counts + 1), held.cast(pa.binary())],
                                                 names=["doc_id", "n", "ids"])
                at += len(counts)

    docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(encode, "doc_id long, n long, ids binary") \
        .write.option("compression", "zstd").parquet(f"{path}/ids")
    encoded = spark.read.parquet(f"{path}/ids")
    lengths = code_lengths(count_ids(encoded, vocabulary))
    used = np.flatnonzero(lengths)
    spark.createDataFrame(pd.DataFrame({"token": used, "bits": lengths[used]}), "token long, bits long") \
        .coalesce(1).write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast(encoding_table(lengths))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = np.cumsum(batch.column(1).to_numpy())
            cuts = np.unique(np.append(np.searchsorted(reach, np.arange(0, reach[-1], TOGETHER)), batch.num_rows)) if len(reach) else []
            for at, end in zip(cuts, cuts[1:]):
                part = batch.slice(at, end - at)
                sizes = part.column(1).to_numpy()
                ids = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint16)
                payload, checkpoints = encode_ids(ids, sizes, shared.value)
                runs = -(-sizes // CHECKPOINT)
                begins = checkpoints[np.cumsum(runs) - runs]  # whole bytes
                payloads = [payload[a:b] for a, b in zip(begins // 8, np.append(begins[1:] // 8, len(payload)))]
                marks = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(runs)), pa.int32()),
                                                 pa.array(checkpoints - np.repeat(begins, runs)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(payloads, pa.binary()), marks],
                                                 names=["doc_id", "n", "payload", "marks"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = start = tokens = size = 0
        held: list[list] = [[], [], [], []]  # document ids, tokens, payloads, checkpoints
        part = 0

        def row() -> pa.RecordBatch:
            values = [part, number, start, held[0], held[1], b"".join(held[2]), held[3]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(),
                     pa.list_(pa.int64())]
            names = [f.split(" ")[0] for f in BLOCK_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        for batch in batches:
            for doc_id, n, payload, marks, part in zip(*(c.to_pylist() for c in batch.columns)):
                held[0].append(doc_id)
                held[1].append(n)
                held[2].append(payload)
                held[3] += [m + size * 8 for m in marks]
                tokens, size = tokens + n, size + len(payload)
                if tokens >= BLOCK:
                    yield row()
                    number, start, tokens, size, held = number + 1, start + tokens, 0, 0, [[], [], [], []]
        if held[0]:
            yield row()

    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = encoded.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    part = F.size(F.filter(F.lit(sorted(bounds)) if bounds else F.array().cast("array<double>"), lambda b: b < F.col("doc_id")))
    coded = encoded.select("doc_id", "n", "ids").mapInArrow(code, "doc_id long, n long, payload binary, marks array<long>")
    (coded.withColumn("part", part).repartitionById(parts, "part").sortWithinPartitions("doc_id")
     .mapInArrow(block, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_file(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """Decode a token file: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids_crc32``.

    The checksum is over the ids as little-endian unsigned 32-bit integers; ``keep_ids`` adds the ``ids`` themselves.
    """
    codes = spark.read.parquet(f"{path}/codes").collect()  # at most one row per id of the vocabulary
    lengths = np.zeros(1 << 16, np.int64)
    for row in codes:
        lengths[row["token"]] = row["bits"]
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    sums = blocks.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before, offsets = 0, {}
    for row in sorted(sums.collect()):  # one row per part
        offsets[row["part"]] = before
        before += row["n"]
    shared = spark.sparkContext.broadcast((lengths, offsets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(shared.value[0])
        for batch in batches:
            for part, _, start, doc_ids, doc_tokens, payload, checkpoints in zip(*batch.columns):
                sizes = np.array(doc_tokens.as_py(), np.int64)
                ids = decode_ids(payload.as_py(), checkpoints.values.to_numpy(), sizes, table)
                ends = np.cumsum(sizes)
                first = shared.value[1][part.as_py()] + start.as_py()
                texts = [ids[a:b] for a, b in zip(ends - sizes, ends)]
                columns = [doc_ids.values, pa.array(first + ends - sizes), pa.array(sizes),
                           pa.array([zlib.crc32(t.tobytes()) for t in texts], pa.int64())]
                if keep_ids:
                    columns.append(pa.array([t.astype(np.int64) for t in texts], pa.list_(pa.int64())))
                names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names[: len(columns)])

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * keep_ids)
