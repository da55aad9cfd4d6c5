"""Encode texts with a tokenizer that never joins characters across white space."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer


class WordEncoder:
    """Encodes each different word once and puts texts together from the results.

    Only for tokenizers that lower the case, split at white space, drop it, and part letters and
    digits from other characters: there a text's ids are those of its words in turn, and a comma or
    full stop after a word can be a word of its own. At most `remembered` words are kept, at about
    200 bytes each; frequent words come early, so the rest are rare.
    """

    def __init__(self, definition: bytes, remembered: int = 100_000) -> None:
        self._remembered = remembered
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[bytes, bytes] = {b"": b""}

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each word as little-endian 32-bit numbers; all words go through in one text."""
        texts = [w.decode("utf-8", "replace") for w in words]
        encoding = self._tokenizer.encode("\n".join(texts), add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4").tobytes()
        starts = np.array(encoding.offsets, np.int64).reshape(-1, 2)[:, 0]
        ends = np.cumsum([len(t) + 1 for t in texts])
        cuts = [0, *(4 * np.searchsorted(starts, ends)).tolist()]
        return {w: ids[a:b] for w, a, b in zip(words, cuts, cuts[1:])}

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        known = self._known
        new = [w for w in words if w not in known]
        if new:
            fresh = self._encode_words(new)
            if len(known) + len(fresh) <= self._remembered:
                known.update(fresh)
            else:
                return [known[w] if w in known else fresh[w] for w in words]
        return [known[w] for w in words]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers; a null text is empty."""
        apart = pc.replace_substring_regex(pc.fill_null(texts, ""), "([0-9A-Za-z])([,.])", r"\1 \2")
        split = pc.ascii_split_whitespace(apart)
        words = split.flatten().dictionary_encode()
        # Beyond ASCII, case and accents depend on each other, so there the tokenizer lowers the case.
        different = words.dictionary
        lowered = pc.if_else(pc.string_is_ascii(different), pc.ascii_lower(different), different).dictionary_encode()
        parts = self._ids_of(lowered.dictionary.cast(pa.binary()).to_pylist())

        lengths = np.array([len(p) // 4 for p in parts], np.int64)
        first = np.cumsum(lengths) - lengths
        word = lowered.indices.to_numpy()[words.indices.to_numpy()]
        counts = lengths[word]
        ends = np.r_[0, np.cumsum(counts)]
        at = np.repeat(first[word] - ends[:-1], counts)
        at += np.arange(len(at))
        ids = np.frombuffer(b"".join(parts), "<u4")[at].tobytes()
        cuts = (4 * ends[split.offsets.to_numpy()]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(1)
def word_encoder(definition: bytes, remembered: int) -> WordEncoder:
    """The encoder of this worker process, kept from task to task with the words it knows."""
    return WordEncoder(definition, remembered)
