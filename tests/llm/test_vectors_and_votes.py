"""Hard negatives, whitening and quality votes against plain numpy versions, on small inputs made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from greenboard.llm import hard_negatives, neighbour_votes, whitening

VECTORS = "vec_id long, embedding array<float>, label int, id string, pivot string, n string, x string"


def vector_rows(count: int, size: int = 6, seed: int = 0) -> list[tuple]:
    """Vectors around a few centres, with ties, repeated rows, copies of one vector and unusable rows."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(5, size))
    values = np.round(centres[random.integers(0, 5, count)] + random.normal(scale=0.4, size=(count, size)), 1)
    values[::3] = values[0]
    extra = ("a", "b", "c", "d")
    rows = [(i * 5, v.tolist(), int(label), *extra) for i, (v, label) in enumerate(zip(values, random.integers(0, 3, count)))]
    odd = [(1, None, 1), (2, [1.0, None], 1), (3, [float("nan")] * size, 1), (4, [float("inf")] * size, 0),
           (6, [0.5, -0.5], 2), (7, [], 1), (50_000, [9.0] * size, None)]
    return rows + [rows[1]] + [(i, v, label, *extra) for i, v, label in odd]


def usable(rows: list[tuple], size: int = 6) -> dict[int, tuple[np.ndarray, int]]:
    out = {}
    for i, v, label, *_ in rows:
        if v is not None and all(x is not None and np.isfinite(x) for x in v):
            out[i] = np.floor(256 * np.array([*v, *[0.0] * (size - len(v))], dtype=np.float32).astype(float)), label
    return out


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    known = {i: row for i, row in usable(rows).items() if row[1] is not None}
    found = set()
    for anchor in (i for i in known if i % 50 == 0):
        v, label = known[anchor]
        score = {i: int(v @ w) for i, (w, _) in known.items()}
        order = sorted(known, key=lambda i: (-score[i], i))
        for positive in [i for i in order if known[i][1] == label and i != anchor][:5]:
            inside = [i for i in order if known[i][1] != label
                      and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]][:3]
            found |= {(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(inside, 1)}
    return found


@pytest.mark.parametrize("block_rows", [4096, 40])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block_rows // 4)
    rows = vector_rows(600)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 50 == 0).collect()
    want = plain_negatives(rows)
    assert len(want) > 50 and len(got) == len(want) and set(map(tuple, got)) == want


def test_cover_tree_holds_every_row_once_within_its_radii():
    rows = np.floor(np.random.default_rng(1).normal(size=(500, 4)) * 20)
    rows[100:300] = rows[0]
    tree = hard_negatives.CoverTree(rows, float((rows ** 2).sum(axis=1).max()))
    assert sorted(np.concatenate([node[0] for node in tree.nodes])) == list(range(500))

    def below(node: int) -> list[int]:
        return [*tree.nodes[node][0], *[i for child in tree.nodes[node][4] for i in below(child)]]

    for centres, _, above, radii, children in tree.nodes:
        for centre, radius, child in zip(centres[above], radii, children):
            assert hard_negatives.distances(rows[[centre]], rows[below(child)], tree.length).max() <= radius


def test_hard_negatives_without_anchors_or_rows(spark):
    empty = spark.createDataFrame([], VECTORS)
    some = spark.createDataFrame([(1, [1.0], 1, *"abcd")], VECTORS)
    for vectors in (empty, some):
        assert hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("by_frequency", [False, True])
def test_whitened_vectors_equal_a_plain_fit(spark, by_frequency):
    rows = vector_rows(2500)
    got = whitening.whitened(spark.createDataFrame(rows, VECTORS), 4, by_frequency).toPandas()
    xs = [(i, usable([(i, *rest)])[i][0]) for i, *rest in rows if usable([(i, *rest)])]
    fit = np.array([x for _, x in xs])
    fit = fit if by_frequency else np.unique(fit, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(xs) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for component in range(1, 5):
        part = got[got["component"] == component].drop_duplicates("vec_id").set_index("vec_id")
        ids, x = zip(*dict(xs).items())
        want = (np.array(x) - total / n) @ directions[:, -component] / np.sqrt(values[-component])
        white = part.loc[list(ids), "whitened"].to_numpy()
        assert min(np.abs(white - want).max(), np.abs(white + want).max()) < 1e-8
        assert part["explained"].iloc[0] == pytest.approx(values[-component] / values.sum())
        assert part.loc[list(ids), "deviation"].tolist() == ((n * np.array(x) - total) ** 2).sum(axis=1).astype(int).tolist()


def test_whitening_of_equal_vectors_and_of_none(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, *"abcd") for i in (1, 1, 2)], VECTORS)
    got = whitening.whitened(same, 4).collect()
    assert [(r["vec_id"], r["component"], r["n"], r["deviation"], r["whitened"], r["explained"]) for r in sorted(got)] == \
        [(i, c, 1, 0, None, None) for i, c in ((1, 1), (1, 1), (1, 2), (1, 2), (2, 1), (2, 2))]
    assert whitening.whitened(same.limit(0), 4).count() == 0


def labelled_texts(count: int) -> tuple[list[tuple], list[tuple]]:
    """Made-up prose, and the same words shouted: good and bad texts."""
    random = np.random.default_rng(2)
    words = np.array(["river", "stone", "and", "the", "walks", "under", "light", "of", "a", "bridge"])
    docs, labels = [], []
    for i in range(count):
        text = " ".join(random.choice(words, 40))
        docs.append((i, text.upper().replace(" ", "!! ") if i % 3 == 0 else text, "s", "t"))
        labels.append((i, int(i % 3 != 0)))
    return docs, labels


def test_votes_tell_held_out_texts_apart(spark):
    docs, labels = labelled_texts(300)
    docs += [(None, docs[0][1], "s", "t"), (1000, None, "s", "t"), (1001, " \n", "s", "t"),
             (1002, "stone and river " * 200_000, "s", "t"), docs[1]]
    learnt = labels[:150] + [(7, None), (None, 1), (5000, 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, score string, label string")
    known = spark.createDataFrame(learnt, "doc_id long, quality int")
    got = {(r["doc_id"], i): r["score"] for i, r in enumerate(neighbour_votes.quality_scores(table, known).collect())}
    scores = {i: score for (i, _), score in got.items()}
    assert len(got) == len(docs) and scores[1000] == scores[1001] == 0 and scores[None] < 0.1 and scores[1002] > 0.9
    assert all((scores[i] > 0.9) == bool(label) and 0 <= scores[i] <= 1 for i, label in labels)


def test_votes_with_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert sorted(map(tuple, neighbour_votes.quality_scores(docs, none).collect())) == [(1, 0.5), (2, 0.0)]
    assert neighbour_votes.quality_scores(docs.limit(0), none).count() == 0


def test_votes_equal_a_full_sort():
    random = np.random.default_rng(3)
    vectors, examples = (neighbour_votes.unit_rows(random.normal(size=(n, 5))) for n in (20, 90))
    labels = random.integers(0, 2, 90)
    for vector, vote in zip(vectors, neighbour_votes.votes(vectors, examples, labels)):
        cosine = np.clip(examples @ vector, 0, 1)
        nearest = np.argsort(-cosine)[:neighbour_votes.NEIGHBOURS]
        weight = cosine[nearest] ** neighbour_votes.SHARPNESS
        assert vote == pytest.approx((weight * labels[nearest]).sum() / weight.sum())
