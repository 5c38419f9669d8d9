"""Quality scores by the votes of labelled neighbours.

A text becomes a vector of term shares: its words by hash, the kinds of three
characters in a row (letters, capitals, digits, marks, ...), and words that
repeat the one before. The main directions of a bounded sample of labelled
texts turn these into short latent vectors. The sample's vectors go to every
task, which compares each text with all of them and lets the most similar ones
vote, by similarity."""

from __future__ import annotations

import zlib
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts that are learnt from; neighbours that vote.
SAMPLE_TEXTS, NEIGHBOURS = 4096, 15
#: Terms for words and latent dimensions.
WORD_TERMS, LATENT = 1024, 48
#: A vote weighs the neighbour's cosine to this power.
SHARPNESS = 4
#: Words whose term a task remembers, and texts that it compares at once.
KNOWN_WORDS, BLOCK_TEXTS = 500_000, 1024

#: Kinds of characters: white space, letters, capitals, digits, common marks,
#: exclamation marks, symbols, the rest. Bytes of longer characters are letters.
KINDS = [b" \t\n\r\x0b\x0c", bytes([*range(97, 123), *range(128, 256)]), bytes(range(65, 91)), bytes(range(48, 58)),
         b".,;:?'\"()-", b"!", b"#*$%&|<>"]
KIND_OF = bytes(next((k for k, members in enumerate(KINDS) if b in members), len(KINDS)) for b in range(256))
N_KINDS = len(KINDS) + 1
TERMS = WORD_TERMS + N_KINDS ** 3 + 1


class WordTerms(dict):
    """The term of every word, remembered for a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        term = self[word] = zlib.crc32(word) % WORD_TERMS
        return term


def term_shares(text: bytes, word_terms: WordTerms) -> np.ndarray:
    """Square roots of the shares that terms have in a text."""
    words = text.split()
    terms = np.bincount(np.fromiter(map(word_terms.__getitem__, words), np.int64, len(words)), minlength=WORD_TERMS)
    kinds = np.frombuffer(text.translate(KIND_OF), np.uint8).astype(np.int64)
    threes = np.bincount((kinds[:-2] * N_KINDS + kinds[1:-1]) * N_KINDS + kinds[2:], minlength=N_KINDS ** 3)
    repeated = sum(map(eq, words, words[1:]))
    return np.sqrt(np.concatenate([terms / max(len(words), 1), threes / max(len(kinds) - 2, 1),
                                   [repeated / max(len(words), 1)]])).astype(np.float32)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def votes(vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each unit vector the mean label of the examples nearest to it, weighted by cosine."""
    cosines = np.clip(vectors @ examples.T, 0, 1)
    k = min(NEIGHBOURS, len(labels))
    nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weights = np.take_along_axis(cosines, nearest, axis=1).astype(np.float64) ** SHARPNESS + 1e-12
    return (weights * labels[nearest]).sum(axis=1) / weights.sum(axis=1)


def quality_scores(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """One row per row of `docs`: id and `score`, from 0 to 1, higher where
    label 1 is likelier. Scores follow from whole texts alone.

    `labels` (id and a label of 0 or 1) says what may be learnt from: of the ids
    that `docs` has, at most `sample_texts` are drawn, by a hash of the id. An id
    with several labels counts with their mean, and rows with a null are ignored.
    Null texts and texts without words score 0. If there is nothing to learn
    from, all others score 0.5. Other columns are ignored."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("id")).agg(F.avg(label_col).alias("label"))
    drawn = known.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi") \
        .orderBy(F.xxhash64("id"), "id").limit(sample_texts)
    word_terms = WordTerms()

    @F.arrow_udf("array<float>")
    def shares(texts: pa.Array) -> pa.Array:
        return pa.array([term_shares(t.as_py() or b"", word_terms) for t in texts], pa.list_(pa.float32()))

    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")) \
        .join(F.broadcast(drawn), "id").select("label", shares("text").alias("terms")).limit(sample_texts).toArrow()
    values = sample["label"].to_numpy()
    terms = sample["terms"].combine_chunks().flatten().to_numpy().reshape(-1, TERMS)
    main = np.linalg.eigh(terms.T @ terms)[1][:, ::-1][:, :LATENT]
    examples = unit_rows(terms @ main)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), BLOCK_TEXTS):
            block = [t.as_py() or b"" for t in texts[at:at + BLOCK_TEXTS]]
            latent = unit_rows(np.stack([term_shares(t, word_terms) for t in block]) @ main)
            scores = votes(latent, examples, values) if len(values) else np.full(len(block), 0.5)
            out.append(np.where([bool(t.strip()) for t in block], scores, 0.0))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return docs.select(F.col(id_col), score(F.col(text_col).cast("binary")).alias("score"))
