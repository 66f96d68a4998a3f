"""Token ids against the tokenizers library."""

from __future__ import annotations

import bisect
import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import bpe, huffman, jobs, packing
from quarry.llm.tokens import WordEncoder, tokenizer_file

from made_texts import prose


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ids_of(library, text, end=()):
    return np.array([*library.encode(text or "", add_special_tokens=False).ids, *end], np.uint32)


def test_pair_tree_finds_the_leftmost_lowest_rank():
    rng = random.Random(2)
    for size in (1, 2, 16, 17, 300):
        ranks = [rng.randint(0, 9) for _ in range(size)]
        tree = bpe.PairTree(list(ranks))
        for _ in range(200):
            at, rank = rng.randrange(size), rng.randint(0, 9)
            ranks[at] = rank
            tree.update(at, rank)
            assert tree.lowest() == (min(ranks), ranks.index(min(ranks)))


@pytest.mark.parametrize("kind", [bpe.SegmentTreeBpe, WordEncoder])
def test_single_characters_in_all_positions(library, kind):
    with open(tokenizer_file(), encoding="utf-8") as f:
        encoder = kind(f.read())
    for code in [*range(1, 0x250), *range(0x250, 0xD800, 97), 0x1F600]:
        text = f"a{chr(code)}b {chr(code)} A{chr(code)}'s9."
        assert encoder.text_ids(text) == ids_of(library, text).tobytes(), hex(code)


def test_encode_and_decode(make_docs, odd_texts, library):
    rows = bpe.encode_texts(make_docs(odd_texts), keep_ids=True).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        ids = ids_of(library, odd_texts[row.doc_id])
        decoded = library.decode(ids.tolist(), skip_special_tokens=False)
        assert row.ids == ids.tolist() and row.n_tokens == len(ids) and row.decoded == decoded
        assert row.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_code_lengths_are_those_of_huffman_and_respect_the_limit():
    counts = np.array([0, 5, 1, 1, 2, 0, 40])
    assert huffman.code_lengths(counts).tolist() == [0, 2, 4, 4, 3, 0, 1]
    steep = np.array([2 ** i for i in range(30)])
    lengths = huffman.code_lengths(steep, 6)
    assert lengths.max() == 6 and (2.0 ** -lengths).sum() <= 1


def test_token_file_round_trip(spark, make_docs, odd_texts, library, tmp_path):
    texts = [*odd_texts, *(prose(i, 40 * i) for i in range(30))]
    huffman.write_token_file(make_docs(texts).repartition(5), str(tmp_path / "file"), parts=3)
    rows = sorted(huffman.read_token_file(spark, str(tmp_path / "file"), keep_ids=True).collect())
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = ids_of(library, text, [2])
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        assert row.ids == ids.tolist()
        start += len(ids)


def test_packing_places_every_piece_once(make_docs, odd_texts, library):
    texts = [*odd_texts, *(prose(i, 9 * i % 400 + 1) for i in range(150))]
    rows = packing.pack(packing.cut_documents(make_docs(texts))).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for doc_id, text in enumerate(texts):
        ids = ids_of(library, text, [0])
        for piece, start in enumerate(range(0, len(ids), 2048)):
            row = pieces.pop((doc_id, piece))
            part = ids[start:start + 2048]
            assert (row.start, row.length, row.ids) == (start, len(part), part.tolist())
    assert not pieces
    check_sequences(rows, 2048, slack=2)


def test_packed_documents_have_the_checksums_of_their_ids(spark, small, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for row in jobs.packed_documents(spark, small).collect():
        part = ids_of(library, texts[row.doc_id], [0])[row.start:row.start + 2048]
        assert (row.length, row.ids_crc32) == (len(part), zlib.crc32(part.tobytes()))


def check_sequences(rows, size, slack):
    sequences = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values(), default=0) <= size
    assert len(sequences) <= -(-sum(r.length for r in rows) // size) + slack


@pytest.mark.parametrize("lengths", [[], [3] * 500, [60] * 40 + [40] * 40, [1, 99, 50, 50, 100], list(range(1, 100)) * 4])
def test_packing_of_plain_lengths(spark, lengths):
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long")
    rows = packing.pack(pieces, 100).collect()
    assert sorted(r.id for r in rows) == list(range(len(lengths)))
    check_sequences(rows, 100, slack=3)


def test_packing_keeps_other_columns(spark):
    names = "piece_no long, length int, sequence_id string, offset string, rank long"
    rows = packing.pack(spark.createDataFrame([(i, 1 + i % 7, "x", "y", -i) for i in range(100)], names), 10)
    assert sorted(rows.columns) == ["length", "offset", "piece_no", "rank", "sequence_id"]
    assert sorted((r.piece_no, r.length, r.rank) for r in rows.collect()) == [(i, 1 + i % 7, -i) for i in range(100)]
    check_sequences(rows.collect(), 10, slack=5)


def plain_best_fit(lengths, size):
    gaps = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, length)
        gap = gaps.pop(at) if at < len(gaps) else size
        bisect.insort(gaps, gap - length)
    return len(gaps)


def test_packing_needs_as_few_sequences_as_piece_by_piece(spark):
    rng = random.Random(4)
    frequent = [1500] * 300 + [700] * 400 + [640] * 200
    for lengths in (frequent, [rng.choice([rng.randint(1, 2048), 90, 701, 1025]) for _ in range(3000)]):
        rows = packing.pack(spark.createDataFrame([(n,) for n in lengths], "length long")).collect()
        assert sorted(r.length for r in rows) == sorted(lengths)
        assert len({r.sequence_id for r in rows}) == plain_best_fit(lengths, 2048)
        check_sequences(rows, 2048, slack=len(rows))
    assert plain_best_fit(frequent, 2048) == 500
