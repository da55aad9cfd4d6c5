import base64
import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablelens.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, round_trips
from tablelens.llm.packing import first_fit, packed_sequences
from tablelens.llm.token_counts import attribute, part_token_counts
from tablelens.llm.word_tokens import WordEncoder
from tests.llm.odd_rows import SCHEMA, documents

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
ODD = [" .\x1c,.\x1d b", "word.,! Word, WORD. x!,", "don't we'll I'M 'tis it's's", "x\x85y z  \n q", "123 ½ ²³ Ⅷ", "日本語 中文 😀",
       "İstanbul ß ΌΣΟΣ Σ.", "<|endoftext|> a", "é ́", "a" * 700]


def path(name):
    return os.path.join(FOLDER, name)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(open(path("byte_bpe_multi_50k.tiktoken"), "rb").read())


@pytest.fixture(scope="module")
def reference():
    lines = open(path("byte_bpe_multi_50k.tiktoken"), "rb")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("reference", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def word_encoders():
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    # So few remembered words that some are encoded anew.
    return WordEncoder(open(path("word_bpe_49k.json"), "rb").read(), remembered=50), tokenizer


def test_byte_bpe_equals_tiktoken(bpe, reference):
    texts = [r[1] for r in documents()] + ODD
    for text, ids in zip(texts, bpe.encode(texts)):
        assert ids.tolist() == reference.encode_ordinary(text or "")
        assert bpe.decode(ids) == (text or "").encode()


def test_byte_bpe_on_long_unbroken_texts(bpe, reference):
    rng = random.Random(6)
    letters = "".join(rng.choice("etaoinshrdlu") for _ in range(20_000))
    for text in (letters, "a" * 20_001, " " * 5_000 + "x", "\n" * 4_097):
        assert bpe.encode([text])[0].tolist() == reference.encode_ordinary(text)
    for text in (letters * 50, " " * 1_000_000 + "end"):  # far beyond what the other library encodes
        assert bpe.decode(bpe.encode([text])[0]) == text.encode()


def test_one_by_one_equals_side_by_side(bpe):
    rng = random.Random(3)
    pieces = [bytes(rng.choice(b"abcdetion \xc3\xa9") for _ in range(rng.randint(2, 60))) for _ in range(300)]
    for piece in pieces:
        together = bpe._merge([piece], 1 << (len(piece) - 1).bit_length())[0]
        assert bpe._merge_one(piece).tolist() == together.tolist()


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(" \n\t\x1c 　abAé中0²'s.😀́"), max_size=40))
def test_byte_bpe_on_any_text(bpe, reference, text):
    assert bpe.encode([text])[0].tolist() == reference.encode_ordinary(text)


def test_round_trip_digests(spark, reference):
    rows = documents()
    found = round_trips(spark.createDataFrame(rows, SCHEMA), path("byte_bpe_multi_50k.tiktoken")).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found:
        ids = reference.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_word_encoder_equals_tokenizer():
    encoder = WordEncoder(open(path("word_bpe_49k.json"), "rb").read())
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    texts = [r[1] or "" for r in documents()] + ODD
    for _ in range(2):  # the second time from memory
        for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([None, "", " "], pa.string())) == [b"", b"", b""]
    assert encoder.encode(pa.array([], pa.string())) == []


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(" \n\x1c\x85　aAHhİΣσé中0²'s,.!\u0331\u0301"), max_size=30), min_size=1, max_size=3))
def test_word_encoder_on_any_text(word_encoders, texts):
    encoder, tokenizer = word_encoders
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_first_fit_equals_a_plain_search():
    rng = random.Random(2)
    lengths = sorted((rng.randint(1, 100) for _ in range(300)), reverse=True)
    free, bins = [], []
    for n in lengths:
        at = next((i for i, room in enumerate(free) if room >= n), len(free))
        free[at:at + 1] = [(free[at] if at < len(free) else 100) - n]
        bins.append(at)
    assert first_fit(lengths, 100)[0] == bins
    assert first_fit([], 100) == ([], [])


def test_packed_sequences_hold_every_token_once(spark):
    rows = documents()
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    found = packed_sequences(spark.createDataFrame(rows, SCHEMA), path("word_bpe_49k.json")).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048
    assert packed_sequences(spark.createDataFrame([], SCHEMA), path("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("rule,tokens", [("first", [1, 2, 0, 1]), ("last", [1, 1, 0, 2]), ("most", [1, 1, 0, 2])])
def test_tokens_that_cross_a_boundary(rule, tokens):
    # Of tokens with 2, 2, 4 and 1 bytes, the third has 1, 1 and 2 bytes in the last three parts.
    assert attribute(np.array([2, 2, 4, 1]), np.array([2, 3, 1, 3]), rule).tolist() == tokens


def test_even_split_goes_to_the_earlier_part():
    assert attribute(np.array([2, 2, 2]), np.array([3, 3]), "most").tolist() == [2, 1]


def test_parts_add_up_to_the_document(spark):
    docs = spark.createDataFrame([(1, "a line\nan\n\nother  \n\n end"), (2, None), (3, "")], "doc_id long, text string")
    found = part_token_counts(docs, F.split("text", "(?<=\n)"), path("byte_bpe_50k.tiktoken")).collect()
    assert {r.doc_id for r in found} == {1, 3}
    assert sum(r.n_tokens for r in found if r.doc_id == 1) == max(r.doc_tokens for r in found)
    fields = part_token_counts(docs, F.array("text", F.lit("tail")), path("byte_bpe_50k.tiktoken")).collect()
    assert {(r.doc_id, r.part): r.n_bytes for r in fields}[(2, 1)] == 4


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_part_counts_equal_a_count_byte_by_byte(spark, reference, rule):
    rng = random.Random(8)
    texts = [r[1] for r in documents() if r[1] and len(r[1]) < 3000] + ["é—日本語 " * 9]
    rows = []
    for i, text in enumerate(texts):
        cuts = sorted(rng.randint(0, len(text)) for _ in range(4))
        rows.append((i, [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])], "x"))
    table = spark.createDataFrame(rows + [(99, None, "x"), (98, ["", None], "x")], "doc_id long, pieces array<string>, part string")
    got = {(r.doc_id, r.part): r.n_tokens for r in part_token_counts(table, F.col("pieces"), path("byte_bpe_multi_50k.tiktoken"), rule).collect()}
    expected = {(98, 0): 0, (98, 1): 0}
    for i, pieces, _ in rows:
        part_of_byte = [p for p, piece in enumerate(pieces) for _ in piece.encode()]
        expected |= {(i, p): 0 for p in range(len(pieces))}
        at = 0
        for token in reference.encode_ordinary("".join(pieces)):
            own = part_of_byte[at:at + len(reference.decode_single_token_bytes(token))]
            at += len(own)
            part = {"first": own[0], "last": own[-1], "most": max(sorted(set(own)), key=own.count)}[rule]
            expected[i, part] += 1
    assert got == expected
