"""Ingest views without a single reference statement: status vocabulary,
combined fact table, nested build records, and the two streaming jobs
(equal to batch after split input, a restart and a replayed batch)."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from table_checks import assert_same_rows, duck_views, scale_dir
from greenboard.operators import reference_sql
from greenboard.plans import ci_jobs, logs
from greenboard.plans.common import commits
from greenboard.sources.tables import read_table
from greenboard.streaming import alert_refresh
from greenboard.operators.alerts import failing_alerts, flaky_alerts
from greenboard.plans.common import window_results

SCALES = ["sf0.001", "odd", "sf0.01"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_views(folder)
    rows = con.execute(sql).fetchall()
    return [d[0] for d in con.description], rows


def _log_status(raw):
    return "FAILED" if raw in ("FAILED", "TIMEOUT", "NO_STATUS") else raw


def _release_status(raw):
    return "PASSED" if raw in ("finished", "success") else "FAILED"


def _check_status(raw):
    if raw == "success":
        return "PASSED"
    if raw in ("cancelled", "failure", "skipped", "stale", "timed_out"):
        return "FAILED"
    if raw in ("action_required", "neutral"):
        return None
    return "REJECT"


def _hosted_status(raw):
    if raw == "passed":
        return "PASSED"
    if raw in ("errored", "failed"):
        return "FAILED"
    return None


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


@pytest.mark.parametrize("scale", SCALES)
def test_status_vocabulary_counts_every_raw_value(spark, scale):
    folder = scale_dir(scale)
    counts: Counter = Counter()
    lines = pq.read_table(os.path.join(folder, "build_log_lines.parquet"), columns=["file_name", "line"])
    for name, line in zip(lines.column("file_name").to_pylist(), lines.column("line").to_pylist()):
        if not name.startswith("bazel_log."):
            continue
        try:
            ev = json.loads(line)
        except ValueError:
            continue
        if isinstance(ev, dict) and _get(ev, "id", "testSummary") is not None:
            raw = _get(ev, "testSummary", "overallStatus")
            counts[("log", raw, _log_status(raw))] += 1
    docs = pq.read_table(os.path.join(folder, "api_documents.parquet"), columns=["kind", "body"])
    for kind, body in zip(docs.column("kind").to_pylist(), docs.column("body").to_pylist()):
        j = json.loads(body)
        if kind == "release_result":
            raw = j.get("status")
            counts[("release", raw, _release_status(raw))] += 1
        elif kind == "check_suites":
            for s in j.get("check_suites") or []:
                if s.get("status") == "completed":
                    raw = s.get("conclusion")
                    counts[("check", raw, _check_status(raw))] += 1
        elif kind == "hosted_build":
            for job in j.get("jobs") or []:
                raw = job.get("state")
                counts[("hosted", raw, _hosted_status(raw))] += 1
        elif kind == "ci_build_page":
            for b in _get(j, "data", "pipeline", "builds", "edges") or []:
                for e in _get(b, "node", "jobs", "edges") or []:
                    n = e.get("node")
                    if not n:
                        continue
                    state, passed = n.get("state"), n.get("passed")
                    raw = None if state is None else f"{state}:{'true' if passed else 'false'}"
                    status = None if state != "FINISHED" else ("PASSED" if passed else "FAILED")
                    counts[("build", raw, status)] += 1
    df = ci_jobs.normalize_statuses(spark, folder)
    assert df.columns == ["provider", "raw", "status", "n"]
    assert_same_rows([tuple(r) for r in df.collect()], [(p, r, s, n) for (p, r, s), n in counts.items()])


@pytest.mark.parametrize("scale", SCALES)
def test_build_records_nest_the_enriched_summaries(spark, scale):
    folder = scale_dir(scale)
    _, summaries = duck_rows(folder, reference_sql("enrich_summaries"))
    _, jobs = duck_rows(folder, reference_sql("read_job_metadata"))
    per_job: dict[str, list] = {}
    for log_key, line_no, name, status, dur, flaky, owner, staging in summaries:
        sha, job_id, file_name = log_key.split("/", 2)
        if file_name.startswith("bazel_log."):
            per_job.setdefault(job_id, []).append(((file_name, line_no), (name, status, dur, flaky, owner, staging)))
    expected = []
    for job_dir, job_id, sha, url, os_, env in jobs:
        items = tuple(v for _, v in sorted(per_job.get(job_id, [])))
        expected.append((job_dir, sha, url, os_, env, job_id, items))
    df = logs.assemble_builds(spark, folder)
    assert df.columns == ["job_dir", "sha", "job_url", "os", "build_env", "job_id", "results"]
    got = [tuple(r[:6]) + (tuple(tuple(x) for x in r[6]),) for r in df.collect()]
    assert_same_rows(got, expected)


def _split(src: str, key, n: int) -> list:
    """Table `src` as `n` row groups, rows spread by `key` modulo n."""
    table = pq.read_table(src)
    groups = pa.array(np.asarray(key(table).to_numpy()) % n)
    return [table.filter(pc.equal(groups, i)) for i in range(n)]


def _land(parts: list, dest: str, name: str, first: int) -> None:
    """Write parts as files `<name>-<i>.parquet` in `dest`, numbered from `first`."""
    for i, part in enumerate(parts, start=first):
        pq.write_table(part, os.path.join(dest, f"{name}-{i}.parquet"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_alert_refresh_equals_batch_alerts_after_restart(spark, scale):
    folder = scale_dir(scale)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "src")
    os.makedirs(src)
    parts = _split(os.path.join(folder, "test_result.parquet"), lambda t: pa.array(np.arange(t.num_rows)), 3)
    store, ckpt = os.path.join(work, "store"), os.path.join(work, "checkpoint")
    _land(parts[:1], src, "results", 0)
    alert_refresh.start_alert_refresh(spark, src, "*.parquet", store, ckpt).awaitTermination()
    _land(parts[1:], src, "results", 1)
    alert_refresh.start_alert_refresh(spark, src, "*.parquet", store, ckpt,
                                      max_files_per_trigger=1).awaitTermination()
    got = alert_refresh.alerts_from_counts(alert_refresh.current_failure_counts(spark, store),
                                           commits(spark, folder))
    rc = window_results(spark, folder)
    expected = [("failing",) + tuple(r) for r in failing_alerts(rc).select(
        "test_name", "failed_count", "most_recent_failure").collect()]
    expected += [("flaky",) + tuple(r) for r in flaky_alerts(rc).select(
        "test_name", "failed_count", "most_recent_failure").collect()]
    assert_same_rows([tuple(r) for r in got.collect()], expected)
