"""Byte-level BPE from a file of token ranks, merged with a segment tree.

A piece of text starts as its bytes. Again and again the neighbours whose joint token has the
lowest rank are merged, the leftmost first. The leaves of a segment tree hold the rank of each
position's pair and the root holds the least, so a merge changes three leaves and their
ancestors. Many pieces are merged side by side, one tree each, as rows of the same arrays.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from tablelens.llm.batches import few_rows

#: Splits a text into the pieces that are merged each for itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between other characters always starts a new piece.
_WORD_START = re.compile(r" (?=\S)(?<=\S )")
_NEVER = np.int64(1) << np.int64(62)
#: Most words that one worker remembers. Frequent words come early, so the rest are rare.
REMEMBERED = 500_000
#: Leaves of all trees that are merged side by side.
LEAVES_AT_ONCE = 1 << 20
#: Fewer pieces than this are merged one by one: work on arrays only pays for many of them.
SIDE_BY_SIDE = 32


class ByteBpe:
    """Encoder and decoder for one file of lines `<token in base64> <rank>`."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._ranks = ranks
        self._pieces = regex.compile(pattern)
        self.tokens = dict(zip(ranks.values(), ranks))
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[t[:i]] << 32) + ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self._rank_of_pair = pairs
        self._pairs = np.array(sorted(pairs), np.int64)
        self._merged = np.array([pairs[p] for p in self._pairs.tolist()], np.int64)
        self._known: dict[str, bytes] = {}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair forms; `_NEVER` for none. Negative ids stand for no token."""
        pair = (left << 32) + right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where((self._pairs[at] == pair) & (left >= 0) & (right >= 0), self._merged[at], _NEVER)

    def _merge(self, pieces: list[bytes], leaves: int) -> list[np.ndarray]:
        """Ids of pieces of 2 to `leaves` bytes; `leaves` is a power of two."""
        count, bits = len(pieces), leaves.bit_length()
        lengths = np.array([len(p) for p in pieces])
        ids = np.full((count, leaves + 1), -1, np.int64)
        ids[np.arange(leaves + 1) < lengths[:, None]] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, leaves + 2), (count, 1))
        before = np.tile(np.arange(-1, leaves), (count, 1))
        # A node holds rank and position in one number, so that the least is the leftmost of the lowest rank.
        tree = np.empty((count, 2 * leaves), np.int64)
        place = np.arange(leaves)
        first = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        tree[:, leaves:] = np.where(first < _NEVER, (first << bits) + place, _NEVER)
        size = leaves
        while size > 1:
            size //= 2
            tree[:, size:2 * size] = np.minimum(tree[:, 2 * size:4 * size:2], tree[:, 2 * size + 1:4 * size:2])
        rows = np.flatnonzero(tree[:, 1] < _NEVER)
        while len(rows):
            at = tree[rows, 1] & ((1 << bits) - 1)
            gone = after[rows, at]
            follower, leader = after[rows, gone], before[rows, at]
            ids[rows, at] = tree[rows, 1] >> bits
            ids[rows, gone] = -1
            after[rows, at] = follower
            inside = follower <= leaves
            before[rows[inside], follower[inside]] = at[inside]
            here = self._pair_ranks(ids[rows, at], ids[rows, np.minimum(follower, leaves)])
            ahead = self._pair_ranks(np.where(leader >= 0, ids[rows, leader], -1), ids[rows, at])
            for leaf, rank in ((gone, np.full(len(rows), _NEVER)), (at, here), (leader, ahead)):
                live = np.flatnonzero((leaf >= 0) & (leaf < leaves))
                row, node = rows[live], leaf[live] + leaves
                tree[row, node] = np.where(rank[live] < _NEVER, (rank[live] << bits) + leaf[live], _NEVER)
                for _ in range(bits - 1):
                    node = node >> 1
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            rows = rows[tree[rows, 1] < _NEVER]
        return [row[row >= 0] for row in ids]

    def _merge_one(self, piece: bytes) -> np.ndarray:
        """Ids of one piece of at least 2 bytes, with the same tree in plain lists."""
        bits = len(piece).bit_length()
        leaves, place, never = 1 << bits, (1 << bits) - 1, int(_NEVER)
        rank_of = self._rank_of_pair.get
        ids = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        tree = [never] * (2 * leaves)

        def node(at: int) -> int:
            rank = rank_of((ids[at] << 32) + ids[after[at]]) if after[at] < len(ids) else None
            return never if rank is None else (rank << bits) + at

        def put(at: int, value: int) -> None:
            at += leaves
            tree[at] = value
            while at > 1:
                at >>= 1
                least = min(tree[2 * at], tree[2 * at + 1])
                if tree[at] == least:
                    return
                tree[at] = least

        tree[leaves:leaves + len(ids)] = map(node, range(len(ids)))
        for at in range(leaves - 1, 0, -1):
            tree[at] = min(tree[2 * at], tree[2 * at + 1])
        while tree[1] < never:
            at = tree[1] & place
            gone = after[at]
            ids[at], ids[gone] = tree[1] >> bits, -1
            after[at] = after[gone]
            if after[at] < len(ids):
                before[after[at]] = at
            put(gone, never)
            put(at, node(at))
            if before[at] >= 0:
                put(before[at], node(before[at]))
        return np.array([i for i in ids if i >= 0], np.int64)

    def _encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Ids of different pieces as little-endian 32-bit numbers."""
        done = {p: self._ranks[p].to_bytes(4, "little") for p in pieces if p in self._ranks}
        by_size: dict[int, list[bytes]] = {}
        for p in pieces:
            if p not in done:
                by_size.setdefault(1 << (len(p) - 1).bit_length(), []).append(p)
        for leaves, group in by_size.items():
            if len(group) < SIDE_BY_SIDE:
                done.update((p, self._merge_one(p).astype("<u4").tobytes()) for p in group)
                continue
            step = max(1, LEAVES_AT_ONCE // leaves)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                done.update((p, ids.astype("<u4").tobytes()) for p, ids in zip(part, self._merge(part, leaves)))
        return done

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; a null text is empty."""
        # The first word of a text has no space before it; the others are looked up with theirs.
        words = [_WORD_START.split(t or "") for t in texts]
        heads = [w[0] for w in words]
        known = self._known
        rest = set().union(*(w[1:] for w in words))
        new = [" " + w for w in rest if w not in known]
        split = {w: [p.encode("utf-8", "replace") for p in self._pieces.findall(w)] for w in {*new, *heads}}
        pieces = self._encode_pieces(list(set().union(*split.values()))) if split else {}
        ids = {w: b"".join(map(pieces.__getitem__, parts)) for w, parts in split.items()}
        fresh = {w[1:]: ids[w] for w in new}
        if len(known) + len(fresh) <= REMEMBERED:
            known.update(fresh)
        else:
            known = {w: known[w] for w in rest if w in known} | fresh
        return [np.frombuffer(ids[head] + b"".join(map(known.__getitem__, w[1:])), "<u4") for head, w in zip(heads, words)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(1)
def byte_bpe(rank_file: bytes) -> ByteBpe:
    """The encoder of this worker process, kept from task to task with the words it knows."""
    return ByteBpe(rank_file)


def round_trips(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`(id_col, n_tokens, ids_sha256, decoded_sha256)` per row: each text encoded, then decoded again.

    `ids_sha256` is the digest of the decimal ids joined by commas. A null text counts as empty;
    repeated rows stay and other columns are ignored.
    """
    ranks = Path(rank_file).read_bytes()
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks)
        for batch in few_rows(batches, 500):
            rows = []
            for ids in bpe.encode(batch.column(1).to_pylist()):
                decimal = ",".join(map(str, ids.tolist())).encode()
                rows.append((len(ids), hashlib.sha256(decimal).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            counts, of_ids, of_texts = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_texts)],
                                             ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        encode, f"id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)
