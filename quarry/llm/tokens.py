"""Token ids of whole texts, word by word, with a bounded cache of words seen before.

The tokenizer files read here drop white space, so the ids of a text are the ids of its
white-space separated words, one after the other. Words repeat: each worker looks a word up in a cache and
encodes only those that it has not met. A text's ids are held as little-endian unsigned
32-bit integers in one ``bytes`` value, ready for checksums and numpy.

The tokenizer file is read once, by the Spark driver, and reaches the executors as a
broadcast value of the file's own size (a few MB).
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .workers import keep

CACHED_WORDS = 700_000  # words kept per worker; when full, the cache starts afresh
EVERYDAY = 7  # up to this many bytes, words are also kept as written, with capitals and stops
WORD_FILE = "word_bpe_49k.json"
LATIN_END = chr(0x250)  # below it, the character classes of ``regex`` agree with the library's


def tokenizer_file(path: str | None = None) -> str:
    """``path`` itself, or the default file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The text of a tokenizer file, for every executor."""
    with open(tokenizer_file(path), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def byte_characters() -> list[str]:
    """The printable character that stands for each of the 256 byte values."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordEncoder(dict):
    """Maps a word (UTF-8 bytes without ASCII white space) to the bytes of its ids.

    ``merge`` turns one normalised pre-token into ids; here the BPE model of the tokenizers library does it.
    """

    def __init__(self, spec: str, most: int = CACHED_WORDS):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.most = most
        self.library = Tokenizer.from_str(spec)
        self.model = self.library.model
        data = json.loads(spec)
        self.characters = byte_characters()
        self.byte_of = {c: b for b, c in enumerate(self.characters)}
        self.split = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split

    def merge(self, word: bytes) -> list[int]:
        text = word.decode() if word.isalpha() else "".join([self.characters[b] for b in word])
        return [t.id for t in self.model.tokenize(text)]

    def pre_tokens(self, text: str) -> list[bytes]:
        """The normalised pre-tokens of a text without special tokens."""
        if text.isascii():
            return [w.encode() for w in self.split(text.lower())]
        if max(text) < LATIN_END:
            return [w.encode() for w in self.split(unicodedata.normalize("NFC", text).lower())]
        words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes([self.byte_of[c] for c in w]) for w, _ in words]

    def pre_token_ids(self, word: bytes) -> bytes:
        ids = self.get(word)
        if ids is None:
            merged = self.merge(word)
            ids = self[word] = struct.pack(f"<{len(merged)}I", *merged)
        return ids

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.most:
            self.clear()
        text = word.decode("utf-8")
        if text.isascii() or max(text) < LATIN_END:
            # most words are letters with a stop or comma after them at most: of the longer ones only the letters are kept
            normal = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).lower()
            letters = normal.rstrip(".,")
            if letters.isalpha():
                ids = self.pre_token_ids(letters.encode())
                if len(letters) < len(normal):
                    ids += self.pre_token_ids(normal[len(letters):].encode())
                if len(word) <= EVERYDAY:
                    self[word] = ids
                return ids
        if "<|" in text:
            ids = b"".join(struct.pack("<I", self.special[part]) if part in self.special else
                           b"".join(map(self.pre_token_ids, self.pre_tokens(part)))
                           for part in self.special_parts(text) if part)
        else:
            ids = b"".join(map(self.pre_token_ids, self.pre_tokens(text)))
        self[word] = ids
        return ids

    def text_ids(self, text: str | None) -> bytes:
        """All ids of a text; none for null."""
        return b"".join(map(self.__getitem__, text.encode("utf-8").split())) if text else b""


def worker_encoder(spec: str, kind: type[WordEncoder] = WordEncoder, most: int = CACHED_WORDS) -> WordEncoder:
    """This worker's encoder, with the words that it has met, ``most`` at most."""
    encoder = keep((kind.__name__, hash(spec)), lambda: kind(spec))
    encoder.most = most
    return encoder


SLICE = 8_000_000  # bytes of text encoded at once


def encode_batch(encoder: WordEncoder, texts: pa.Array, size: int = SLICE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of many texts at once: for consecutive slices, all ids and the number of ids of each text.

    Arrow splits the texts and finds the distinct words, so that each is looked up once per slice of about ``size`` bytes.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    reach = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else np.zeros(0)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(reach, (reach[at - 1] if at else 0) + size, side="right")))
        split = pc.ascii_split_whitespace(texts.slice(at, end - at))
        coded = split.flatten().dictionary_encode()
        pieces = [encoder[w] if w else b"" for w in coded.dictionary.cast(pa.large_binary()).to_pylist()]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        known = np.frombuffer(b"".join(pieces), np.uint32)
        words = coded.indices.to_numpy()
        counts = sizes[words]
        ends = np.cumsum(counts)
        index = np.repeat(((np.cumsum(sizes) - sizes)[words] - (ends - counts)).astype(np.int32), counts)
        index += np.arange(len(index), dtype=np.int32)
        ids = known[index]
        reached = np.concatenate([[0], ends])[np.cumsum(pc.list_value_length(split).to_numpy())]
        yield ids, np.diff(reached, prepend=0)
        at = end


def encode_documents(docs: DataFrame, describe: Callable[[np.ndarray], list[tuple]], fields: dict[str, pa.DataType],
                     end_id: int, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     finish: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter, added: dict[str, T.DataType] | None = None) -> DataFrame:
    """The rows that ``describe`` makes of each text's ids with ``end_id`` after them, under the text's own id.

    ``fields`` names and types the columns of those rows. A null text counts as empty. ``finish`` may add the columns ``added`` to a task's batches.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spec = broadcast_tokenizer(spark, tokenizer)

    def encoded(batches):
        encoder = worker_encoder(spec.value)
        for batch in batches:
            first = 0
            for ids, counts in encode_batch(encoder, batch.column(1)):
                rows, owners, at = [], [], 0
                for number, count in enumerate(counts.tolist(), first):
                    made = describe(np.append(ids[at:at + count], np.uint32(end_id)))
                    rows += made
                    owners += [number] * len(made)
                    at += count
                first += len(counts)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), fields.values())]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners)), *columns], names=["key", *fields])

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.list_(pa.int32()): "array<int>"}
    schema = ", ".join([f"key {rows.schema['key'].dataType.simpleString()}", *(f"{n} {names[t]}" for n, t in fields.items()),
                        *(f"{n} {t.simpleString()}" for n, t in (added or {}).items())])
    return rows.mapInArrow(lambda batches: finish(encoded(batches)), schema).withColumnRenamed("key", id_col)
