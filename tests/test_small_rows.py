"""Operators on small rows built here, including odd ones: a hot key, ties,
nulls, repeated rows, single values, zone offsets and daylight-saving edges.
All names, shas and texts below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from greenboard.functions.status import check_status, hosted_status, log_status
from greenboard.functions.timeutil import in_working_hours, wall_clock_as_utc
from greenboard.operators import history, ranking
from greenboard.operators.issues import signature
from greenboard.operators.ordering import exact_percentiles, rank_rows
from greenboard.operators.owners import backfill_owners
from greenboard.sources.tables import TEST_RESULT_DDL

UTC = dt.timezone.utc


def test_exact_percentiles_match_numpy_with_hot_key_ties_and_singletons(spark):
    rng = random.Random(7)
    rows = []
    # One hot key with a third of the rows, many repeated values, and keys
    # with one or two values.
    rows += [("hot", float(rng.choice([0.0, 1.5, 600.0, rng.random() * 100]))) for _ in range(3000)]
    for k in range(200):
        rows += [(f"k{k}", rng.random() * 50) for _ in range(rng.randint(1, 30))]
    rows += [("single", 42.0), ("pair", 1.0), ("pair", 3.0), ("nulls", None), ("nulls", 5.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    qs = [0.0, 0.5, 0.9]
    out = {r["k"]: r for r in exact_percentiles(df, "k", "v", qs).collect()}
    by_key: dict[str, list[float]] = {}
    for k, v in rows:
        if v is not None:
            by_key.setdefault(k, []).append(v)
    assert set(out) == set(by_key)
    for k, vs in by_key.items():
        assert out[k]["n"] == len(vs)
        for i, q in enumerate(qs):
            assert out[k][f"q_{i}"] == pytest.approx(float(np.percentile(vs, q * 100)), rel=1e-12, abs=1e-12)


def test_exact_percentiles_with_key_runs_crossing_arrow_batches(spark):
    rng = random.Random(11)
    rows = [("hot", rng.random()) for _ in range(2000)]
    rows += [(f"k{k:03d}", rng.random()) for k in range(120) for _ in range(rng.randint(1, 40))]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        out = {r["k"]: r for r in exact_percentiles(df, "k", "v", [0.25, 0.5, 0.99]).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    by_key: dict[str, list[float]] = {}
    for k, v in rows:
        by_key.setdefault(k, []).append(v)
    assert set(out) == set(by_key)
    for k, vs in by_key.items():
        for i, q in enumerate([0.25, 0.5, 0.99]):
            assert out[k][f"q_{i}"] == pytest.approx(float(np.percentile(vs, q * 100)), rel=1e-12, abs=1e-12)


def test_rank_rows_numbers_a_total_order_across_partitions(spark):
    rows = [(f"t{i:04d}", float(i % 17)) for i in range(1000)]
    df = spark.createDataFrame(rows, "name string, score double").repartition(9)
    ranked = rank_rows(df, [F.col("score").desc(), F.col("name").asc()]).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(((r["rank"], r["name"]) for r in ranked))
    assert got == [(i + 1, name) for i, (name, _) in enumerate(expected)]


def _results(spark, rows):
    return spark.createDataFrame(rows, TEST_RESULT_DDL)


def _row(name, status, sha="s0", dur=1.0, flaky=False, owner="team_a", staging=False, os_="linux"):
    return (name, status, "env", os_, "url", "job", sha, dur, flaky, owner, staging)


def test_recency_weights_count_repeated_rows_and_ignore_old_commits(spark):
    rc_rows = [
        _row("a", "FAILED") + (0,), _row("a", "FAILED") + (0,),          # a repeated row counts twice
        _row("a", "FLAKY") + (3,), _row("a", "PASSED", dur=600.0) + (1,),  # exactly 600 s is not slow
        _row("a", "PASSED", dur=600.5) + (2,), _row("a", "PASSED", flaky=True) + (4,),
        _row("b", "FAILED") + (12,), _row("b", "TIMEOUT") + (5,),           # raw TIMEOUT is not FAILED here
        _row("c", "FAILED") + (100,),                                      # outside the weighting horizon
    ]
    rc = spark.createDataFrame(rc_rows, TEST_RESULT_DDL + ", idx int")
    got = {r["test_name"]: tuple(r[1:]) for r in ranking.recency_weights(rc).collect()}
    # failed, flaky, slow, recent, green_flaky
    assert got["a"] == (200, 97, 98, 20, 96)
    assert got["b"] == (88, 0, 0, 0, 0)
    assert "c" not in got
    cells = history.status_counts(rc)
    from_cells = {r["test_name"]: tuple(r[1:]) for r in ranking.recency_weights_from_cells(cells).collect()}
    assert from_cells == got


def test_backfill_owners_is_idempotent_and_keeps_every_row(spark):
    rows = [_row("t", "PASSED", owner="unknown"), _row("t", "PASSED", owner="UNKNOWN"),
            _row("t", "FAILED", owner="team_b"), _row("t", "FAILED", owner="team_b"),
            _row("u", "PASSED", owner="Unknown"), _row("v", "PASSED", owner=None),
            _row("v", "PASSED", owner="team_c")]
    once = backfill_owners(_results(spark, rows))
    twice = backfill_owners(once)
    a = sorted(map(tuple, once.collect()), key=str)
    assert a == sorted(map(tuple, twice.collect()), key=str)
    assert len(a) == len(rows)
    owners = {(r[0], r[9]) for r in a}
    assert owners == {("t", "team_b"), ("u", "Unknown"), ("v", None), ("v", "team_c")}


def test_issue_signature_is_greedy_within_one_line(spark):
    bodies = [
        ("DataCaseName-linux://a:b-END",),
        ("text DataCaseName-x-END and DataCaseName-y-END",),     # greedy: spans both markers
        ("DataCaseName-first-END\nDataCaseName-second-END",),     # first line wins
        ("datacasename-lower-END",),                              # case-sensitive
        ("DataCaseName-\n-END",),                                 # markers on different lines
        (None,),
    ]
    df = spark.createDataFrame(bodies, "body string")
    got = [r[0] for r in df.select(signature(F.col("body"))).collect()]
    assert got == ["linux://a:b", "x-END and DataCaseName-y", "first", None, None, None]


def test_layer_times_drop_their_offset(spark):
    texts = [("2024-03-01T10:00:00Z",), ("2024-03-01T10:00:00+02:00",), ("2024-03-01T10:00:00.123456789Z",),
             ("2024-03-01T10:00:00.5-07:00",), ("not a time",), (None,)]
    df = spark.createDataFrame(texts, "t string")
    got = [r[0] for r in df.select(wall_clock_as_utc(F.col("t"))).collect()]
    base = dt.datetime(2024, 3, 1, 10, 0, 0, tzinfo=UTC)
    assert [g.astimezone(UTC) if g else None for g in got] == [
        base, base, base.replace(microsecond=123456), base.replace(microsecond=500000), None, None]


def test_working_hours_follow_pacific_time_across_daylight_saving(spark):
    cases = [
        (dt.datetime(2024, 3, 8, 16, 59, 59, tzinfo=UTC), False),   # Fri 08:59:59 PST
        (dt.datetime(2024, 3, 8, 17, 0, 0, tzinfo=UTC), True),      # Fri 09:00 PST
        (dt.datetime(2024, 3, 9, 1, 0, 0, tzinfo=UTC), False),      # Fri 17:00 PST
        (dt.datetime(2024, 3, 9, 18, 0, 0, tzinfo=UTC), False),     # Saturday
        (dt.datetime(2024, 3, 11, 16, 0, 0, tzinfo=UTC), True),     # Mon 09:00 PDT after the change
        (dt.datetime(2024, 3, 11, 15, 59, 0, tzinfo=UTC), False),   # Mon 08:59 PDT
        (dt.datetime(2024, 3, 12, 0, 0, 0, tzinfo=UTC), False),     # Mon 17:00 PDT
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ts timestamp")
    got = [r[0] for r in df.select(in_working_hours(F.col("ts"))).collect()]
    assert got == [c[1] for c in cases]


def test_status_vocabularies_on_odd_values(spark):
    raws = [("FAILED",), ("TIMEOUT",), ("NO_STATUS",), ("FLAKY",), ("PASSED",), ("weird",), (None,)]
    df = spark.createDataFrame(raws, "r string")
    assert [r[0] for r in df.select(log_status(F.col("r"))).collect()] == \
        ["FAILED", "FAILED", "FAILED", "FLAKY", "PASSED", "weird", None]
    checks = [("success",), ("timed_out",), ("neutral",), ("action_required",), ("brand_new",)]
    cdf = spark.createDataFrame(checks, "r string")
    assert [r[0] for r in cdf.select(check_status(F.col("r"))).collect()] == \
        ["PASSED", "FAILED", None, None, "REJECT"]
    hosted = [("passed",), ("errored",), ("failed",), ("started",), ("canceled",)]
    hdf = spark.createDataFrame(hosted, "r string")
    assert [r[0] for r in hdf.select(hosted_status(F.col("r"))).collect()] == \
        ["PASSED", "FAILED", "FAILED", None, None]


def test_ranks_are_whole_when_partitions_are_merged(spark):
    """Many small partitions, merged differently by each reader of the sorted
    rows, also inside a union."""
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
                "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(20_000).select((F.col("id") % 97).alias("failed_count"), F.col("id").cast("string").alias("test_name"),
                                          F.lit("x" * 50).alias("other"))
        ranked = rank_rows(rows, [F.desc("failed_count"), F.asc("test_name")])
        assert [r["rank"] for r in ranked.collect()] == list(range(1, 20_001))
        assert ranked.select("rank").union(spark.range(3)).distinct().count() == 20_001
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_log_line_is_exactly_one_json_value(spark):
    from greenboard.sources.build_logs import is_one_json_value

    good = ['{"a": 1}', ' {"a": [1, {"b": null}]} ', "[]", "1", '"x"', '{"a": 1, "a": 2}']
    bad = [None, "", "  ", "{'id': 1}", '{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}}',
           '1},{"k":2', '1,"b":2', '{"a":', "1}]"]
    lines = spark.createDataFrame([(x,) for x in good + bad], "line string")
    got = {r[0]: r[1] for r in lines.select("line", is_one_json_value(F.col("line"))).collect()}
    assert got == {x: True for x in good} | {x: False for x in bad}


def test_owner_digest_lists_each_alert_test_once(spark):
    from greenboard.operators.alerts import owner_alert_digest

    failing = spark.createDataFrame([("t1", 4), ("t2", 9), ("t3", 3)], "test_name string, failed_count long")
    flaky = spark.createDataFrame([("t2", 12)], "test_name string, failed_count long")
    owners = spark.createDataFrame([("t1", "b"), ("t1", None), ("t1", "Unknown"), ("t2", "b"), ("t2", "c"), ("t3", "unknown")],
                                   "test_name string, owner string")
    got = {r["owner"]: r for r in owner_alert_digest(failing, flaky, owners).collect()}
    assert {o: (r["n_failing"], r["n_flaky"], r["failing"], r["flaky"]) for o, r in got.items()} == \
        {"b": (2, 1, ["t2", "t1"], ["t2"]), "unknown": (1, 0, ["t3"], [])}
    assert "`t2` failed 12 times" in got["b"]["text"] and "`t1` failed 4 times" in got["b"]["text"]
