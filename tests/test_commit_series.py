"""Series that follow the tests commit by commit: repeated and differently split steps, and run times against exact ranks."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from table_checks import scale_dir
from greenboard.plans import commit_series
from greenboard.plans.common import results
from greenboard.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_run_times_are_within_one_percent_of_their_rank(spark, scale):
    folder = scale_dir(scale)
    feed = [r["sha"] for r in read_table(spark, folder, "commit_feed").orderBy("pos").collect()]
    place = {sha: i for i, sha in enumerate(feed)}
    times = defaultdict(lambda: defaultdict(list))
    for r in results(spark, folder).select("test_name", "sha", "test_duration_s").collect():
        if r["sha"] in place:
            times[r["test_name"]][place[r["sha"]]].append(r["test_duration_s"])
    got = {(r["test_name"], place[r["sha"]]): r for r in commit_series.duration_trend(spark, folder).collect()}
    assert got.keys() == {(test, i) for test, runs in times.items() for i in runs}
    for (test, at), r in got.items():
        values = sorted(v for i in range(at, at + 51) for v in times[test].get(i, []))
        assert r["n"] == len(values) and r["p50"] <= r["p90"]
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            want, allowed = q * (len(values) - 1), max(1, len(values) / 100)
            assert value in values
            assert bisect_left(values, value) - allowed <= want <= bisect_right(values, value) - 1 + allowed
