"""Cached API documents: one JSON body per row, with kind and key.

Bodies are decoded with declared schemas by `from_json`, which reads only the
declared fields. When a key was fetched more than once, `latest_documents`
keeps the newest fetch (then the greatest doc_id) with a partial/final
aggregate, so repeated keys are resolved without a sort of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _struct(**fields) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


CHECK_SUITES_SCHEMA = _struct(check_suites=T.ArrayType(_struct(
    app=_struct(slug=S), status=S, conclusion=S, check_runs_url=S)))

CHECK_RUNS_SCHEMA = _struct(check_runs=T.ArrayType(_struct(
    id=L, external_id=S, html_url=S, started_at=S, completed_at=S)))

HOSTED_BUILD_SCHEMA = _struct(
    commit=_struct(sha=S),
    jobs=T.ArrayType(_struct(id=L, state=S, started_at=S, finished_at=S,
                             config=_struct(os=S, env=S))))

_ARTIFACT = _struct(uuid=S, downloadURL=S, path=S)
_JOB_NODE = _struct(
    uuid=S, label=S, passed=B, state=S, url=S, startedAt=S, finishedAt=S,
    build=_struct(number=L, commit=S),
    artifacts=_struct(edges=T.ArrayType(_struct(node=_ARTIFACT))))
_JOBS = _struct(edges=T.ArrayType(_struct(node=_JOB_NODE)))
_BUILDS = _struct(edges=T.ArrayType(_struct(node=_struct(jobs=_JOBS))))
BUILD_PAGE_SCHEMA = _struct(data=_struct(pipeline=_struct(builds=_BUILDS)))

TEST_STATE_SCHEMA = _struct(state=S)
RELEASE_RESULT_SCHEMA = _struct(status=S, runtime=D, stable=B, buildkite_url=S)
RELEASE_CONFIG_SCHEMA = _struct(name=S, team=S)


def latest_documents(docs: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per (kind, doc_key): the newest fetch, ties by greatest doc_id."""
    if kind is not None:
        docs = docs.where(F.col("kind") == F.lit(kind))
    newest = docs.groupBy("kind", "doc_key").agg(
        F.max(F.struct("fetched_at", "doc_id", "body")).alias("d"))
    return newest.select("d.doc_id", "kind", "doc_key", "d.fetched_at", "d.body")


def decode(docs: DataFrame, schema: T.StructType) -> DataFrame:
    """Documents with their body decoded into column `j`."""
    return docs.select("doc_id", "doc_key", "fetched_at", F.from_json("body", schema).alias("j"))


def of_kind(docs: DataFrame, kind: str, schema: T.StructType, latest: bool = True) -> DataFrame:
    """Decoded documents of one kind, newest fetch per key unless `latest` is off."""
    chosen = latest_documents(docs, kind) if latest else docs.where(F.col("kind") == F.lit(kind))
    return decode(chosen, schema)
