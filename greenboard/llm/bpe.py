"""Byte-level BPE encoding and decoding of whole texts.

The tokens of a text prefix never depend on what follows it, except for the
last one. So a word's encoding is known once, for each of its prefixes, the
last token is known. The encoder walks the trie of the distinct words it has
not met yet depth first and finds each node's last token from the states on
the path above it: prefixes that words share are encoded once.
"""

from __future__ import annotations

import functools
import json
import math
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

#: Byte-level BPE splits a text into these pieces before it merges bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Keys of the suffix tree are byte values; this one holds the token that begins there.
END = -1
#: Words kept with their encodings in each Python worker, pairs of tokens of
#: which it knows whether they go together, and characters encoded at a time.
KNOWN_WORDS = 700_000
KNOWN_PAIRS = 1_000_000
CHARS_AT_ONCE = 1_000_000


def letters_of_bytes() -> list[str]:
    """The letter that stands for each byte in a tokenizer file: printable
    Latin-1 bytes stand for themselves, the others follow from code point 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class ByteBPE:
    """The vocabulary and merges of a byte-level BPE tokenizer file."""

    def __init__(self, file_content: bytes):
        spec = json.loads(file_content)
        model = spec["model"]
        if model.get("type") != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" \
                or spec.get("normalizer") or spec["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("not a byte-level BPE tokenizer without normalizer and prefix space")
        byte_of = {letter: b for b, letter in enumerate(letters_of_bytes())}
        ids = model["vocab"]
        added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.bytes_of = [b""] * (1 + max([*ids.values(), *added.values()]))
        self.suffixes: dict = {}
        for token, i in ids.items():
            if token not in added:
                self.bytes_of[i] = bytes(byte_of[c] for c in token)
                node = self.suffixes
                for b in reversed(self.bytes_of[i]):
                    node = node.setdefault(b, {})
                node[END] = i
        for token, i in added.items():
            self.bytes_of[i] = token.encode()
        #: How each token arises: (rank of the merge, left part, right part).
        self.origin = [(-1, i, i) for i in range(len(self.bytes_of))]
        self.rank: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = ids[left], ids[right]
            self.rank[a, b] = rank
            self.origin[ids[left + right]] = (rank, a, b)
        self.neighbours: dict[int, bool] = {}
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.bytes_of))]
        self.added = {content: self.packed[i] for content, i in added.items()}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") \
            if added else None
        self.known = dict(self.added)

    def may_follow(self, a: int, b: int) -> bool:
        """Whether tokens a and b can stand side by side: no merge joins them
        while either is built up. Merges happen in order of rank, equal ranks
        from left to right, so the two inner edges are taken apart latest
        merge first, and each pair that ever touched is looked up."""
        pair = a * len(self.bytes_of) + b
        found = self.neighbours.get(pair)
        if found is None:
            if len(self.neighbours) >= KNOWN_PAIRS:
                self.neighbours.clear()
            i, j, i_ends, j_ends = a, b, math.inf, math.inf
            while True:
                rank = self.rank.get((i, j))
                if rank is not None and rank < i_ends and rank <= j_ends:
                    found = False
                    break
                (i_born, _, i_part), (j_born, j_part, _) = self.origin[i], self.origin[j]
                if i_born == j_born == -1:
                    found = True
                    break
                if i_born >= j_born:
                    i, i_ends = i_part, i_born
                if j_born >= i_born:
                    j, j_ends = j_part, j_born
            self.neighbours[pair] = found
        return found

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of distinct words.

        In sorted order the words follow each other as a depth-first walk of
        their trie meets them. `states` holds the last token of every prefix on
        the path from the root to the current word; what the next word shares
        with it stays, and only the nodes below are worked out."""
        out: dict[str, bytes] = {}
        states: list[int] = []
        last = b""
        for spelled, word in sorted([(w.encode(), w) for w in words]):
            depth, shared = 0, min(len(last), len(spelled))
            while depth < shared and last[depth] == spelled[depth]:
                depth += 1
            del states[depth:]
            for end in range(depth + 1, len(spelled) + 1):
                # Of the tokens that end here, one can follow the prefix before it.
                node, start = self.suffixes, end
                while True:
                    start -= 1
                    node = node[spelled[start]]
                    token = node.get(END)
                    if token is not None and (start == 0 or self.may_follow(states[start - 1], token)):
                        break
                states.append(token)
            ids, end = [], len(states)
            while end:
                ids.append(self.packed[states[end - 1]])
                end -= len(self.bytes_of[states[end - 1]])
            out[word] = b"".join(reversed(ids))
            last = spelled
        return out

    def words(self, text: str) -> list[str]:
        """The pieces of a text that are encoded each by itself."""
        if self.split_added and self.split_added.search(text):
            return [w for part in self.split_added.split(text)
                    for w in ([part] if part in self.added else pieces(part))]
        return pieces(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, packed as little-endian unsigned 32-bit integers."""
        split = [self.words(t) for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            # The words met first are the frequent ones, so they stay.
            kept = set().union(self.added, islice(self.known, KNOWN_WORDS // 2), *split)
            self.known = {w: ids for w, ids in self.known.items() if w in kept}
        self.known.update(self.encode_words(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; ids outside the vocabulary give nothing."""
        ids = np.frombuffer(packed, dtype="<u4")
        known = ids[ids < len(self.bytes_of)].tolist()
        return b"".join(map(self.bytes_of.__getitem__, known)).decode("utf-8", "replace")


def pieces(text: str) -> list[str]:
    """Split a text by WORDS. Libraries know different versions of Unicode, so
    a text with unassigned characters is left to the tokenizers library."""
    if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text)):
        spans = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[a:b] for _, (a, b) in spans]
    return WORDS.findall(text)


@functools.lru_cache(maxsize=2)
def _loaded(file_content: bytes) -> ByteBPE:
    return ByteBPE(file_content)


def tokenizer_file(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file (a few MB, whatever the size of the data) for the executors."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def _in_parts(values: pa.Array, size: int) -> Iterator[list]:
    """Values in order, in lists that are about `size` long when joined; null becomes None."""
    part, held = [], 0
    for value in values:
        part.append(value.as_py())
        held += len(part[-1] or "")
        if held >= size:
            yield part
            part, held = [], 0
    yield part


def encode_text(text: Column, tokenizer: Broadcast) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit
    integers. A null text counts as empty."""
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = _loaded(tokenizer.value)
        return pa.concat_arrays([pa.array(bpe.encode([t or "" for t in part]), pa.binary())
                                 for part in _in_parts(texts, CHARS_AT_ONCE)])

    return encode(text)


def decode_ids(ids: Column, tokenizer: Broadcast) -> Column:
    """The text of packed token ids; null counts as no ids."""
    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        bpe = _loaded(tokenizer.value)
        return pa.concat_arrays([pa.array([bpe.decode(ids or b"") for ids in part], pa.string())
                                 for part in _in_parts(packed, CHARS_AT_ONCE)])

    return decode(ids)


def tokenize_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `n_tokens` and the packed `ids` of
    its whole text. Null and empty texts have no tokens; ids may be null or
    repeat; other columns are ignored."""
    ids = encode_text(F.col(text_col), tokenizer_file(docs.sparkSession, tokenizer_path))
    return docs.select(F.col(id_col), ids.alias("ids")) \
        .select(id_col, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")
