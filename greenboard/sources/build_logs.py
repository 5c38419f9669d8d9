"""Raw build-event logs, job metadata and the object-store listing.

A log is the set of lines sharing (sha, job_id, file_name); each line is one
JSON build event. Lines are parsed once with a declared, narrow schema (only
the fields the analytics read), so the JSON parser skips everything else,
including long progress text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_FILE_PREFIX = "bazel_log."
STAGING_VARIABLE = "CI_STAGING_TESTS"
MAX_LOG_BYTES = 100_000_000
LISTING_PREFIX_CHARS = 20
LISTING_KEY_PREFIX = "ci-events/main/"

_LABEL = T.StructType([T.StructField("label", T.StringType())])

EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.StructType([
        T.StructField("targetConfigured", _LABEL),
        T.StructField("testSummary", _LABEL),
        T.StructField("configuration", T.StructType([T.StructField("id", T.StringType())])),
    ])),
    T.StructField("configured", T.StructType([
        T.StructField("targetKind", T.StringType()),
        T.StructField("tag", T.ArrayType(T.StringType())),
    ])),
    T.StructField("configuration", T.StructType([
        T.StructField("makeVariable", T.MapType(T.StringType(), T.StringType())),
    ])),
    T.StructField("testSummary", T.StructType([
        T.StructField("overallStatus", T.StringType()),
        T.StructField("totalRunDurationMillis", T.StringType()),
    ])),
    T.StructField("_corrupt_record", T.StringType()),
])

EVENT_COLUMNS = [
    "log_key", "sha", "job_id", "file_name", "line_no", "has_target", "has_summary",
    "target_label", "summary_label",
    "has_configuration", "target_kind", "tags", "make_variables", "overall_status", "duration_ms",
]


def log_key(sha: Column, job_id: Column, file_name: Column) -> Column:
    return F.concat_ws("/", sha, job_id, file_name)


#: Single quotes aren't JSON, but are accepted unless this says otherwise.
STRICT = {"allowSingleQuotes": "false"}


def is_one_json_value(text: Column, quotes_checked: Column | None = None) -> Column:
    """Whether a text is exactly one JSON value. Parsers stop at the end of the
    first value and ignore what follows, so the text has to fill two places
    that nothing else fits in: the only item of a list, and a field's value.
    Its quotes are checked by one more parse, but where `quotes_checked`."""
    as_list = F.concat(F.lit("["), text, F.lit("]"))
    as_field = F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    quotes = F.size(F.from_json(as_list, "array<string>", STRICT)) == 1
    if quotes_checked is not None:
        quotes = F.when(quotes_checked, F.lit(True)).otherwise(quotes)
    return F.coalesce((F.json_array_length(as_list) == 1) & as_field & quotes, F.lit(False))


def parse_events(lines: DataFrame) -> DataFrame:
    """Every log line with its parsed event fields and a `valid` flag: the
    line is exactly one JSON value."""
    ev = F.from_json(F.col("line"), EVENT_SCHEMA, {**STRICT, "columnNameOfCorruptRecord": "_corrupt_record"})
    parsed = lines.select("sha", "job_id", "file_name", "line_no", "line", ev.alias("e"))
    return parsed.select(
        log_key(F.col("sha"), F.col("job_id"), F.col("file_name")).alias("log_key"),
        "sha", "job_id", "file_name", "line_no",
        F.col("e.id.targetConfigured").isNotNull().alias("has_target"),
        F.col("e.id.testSummary").isNotNull().alias("has_summary"),
        F.col("e.id.targetConfigured.label").alias("target_label"),
        F.col("e.id.testSummary.label").alias("summary_label"),
        F.col("e.id.configuration").isNotNull().alias("has_configuration"),
        F.col("e.configured.targetKind").alias("target_kind"),
        F.col("e.configured.tag").alias("tags"),
        F.col("e.configuration.makeVariable").alias("make_variables"),
        F.col("e.testSummary.overallStatus").alias("overall_status"),
        F.col("e.testSummary.totalRunDurationMillis").alias("duration_ms"),
        is_one_json_value(F.col("line"), F.col("e._corrupt_record").isNull()).alias("valid"),
        "line",
    )


def is_build_log(file_name: Column) -> Column:
    return file_name.startswith(LOG_FILE_PREFIX)


def read_build_events(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed event rows of 'bazel_log.*' files, and the rejects (lines that
    are not valid JSON) with their provenance and raw text."""
    parsed = parse_events(lines.where(is_build_log(F.col("file_name"))))
    events = parsed.where(F.col("valid")).select(*EVENT_COLUMNS)
    rejects = parsed.where(~F.col("valid")).select("log_key", "line_no", "line")
    return events, rejects


def staged_events(lines: DataFrame) -> DataFrame:
    """Narrow parsed events of 'bazel_log.*' files for staging as a table:
    the event columns, the `valid` flag and the raw text of invalid lines
    only (the long raw text of valid lines is dropped)."""
    parsed = parse_events(lines.where(is_build_log(F.col("file_name"))))
    return parsed.select(*EVENT_COLUMNS, "valid", F.when(~F.col("valid"), F.col("line")).alias("line"))


def valid_events(lines: DataFrame, build_logs_only: bool = False) -> DataFrame:
    """Parsed, valid events of all logs (or only 'bazel_log.*' files)."""
    if build_logs_only:
        lines = lines.where(is_build_log(F.col("file_name")))
    return parse_events(lines).where(F.col("valid")).select(*EVENT_COLUMNS)


def read_job_metadata(metadata: DataFrame) -> DataFrame:
    """Typed job records: job_dir, job id from the folder, commit from the
    file, job URL, OS (osx written darwin) and build environment."""
    os_name = F.col("build_env.TRAVIS_OS_NAME")
    return metadata.select(
        F.concat_ws("/", F.col("folder_sha"), F.col("job_id")).alias("job_dir"),
        "job_id",
        F.col("build_env.TRAVIS_COMMIT").alias("sha"),
        F.col("build_env.TRAVIS_JOB_WEB_URL").alias("job_url"),
        F.when(os_name == F.lit("osx"), F.lit("darwin")).otherwise(os_name).alias("os"),
        F.col("build_config.config.env").alias("build_env"),
    )


def screen_log_files(listing: DataFrame, blocked: list[str] | None = None,
                     max_bytes: int = MAX_LOG_BYTES) -> tuple[DataFrame, DataFrame]:
    """Parse object-listing lines into (key, size, sha, keep) and rejects.

    Each line drops its 20-character time prefix and splits on white space;
    lines not giving exactly two fields are rejected. Folder keys (ending
    '/') give no row. `keep` is false for files over `max_bytes` and for
    files of commits in the `blocked` list."""
    fields = F.split(F.trim(F.substring(F.col("line"), LISTING_PREFIX_CHARS + 1, 1 << 30), F.lit(" \t\r\n\f\v")), r"\s+")
    parts = listing.select("line", fields.alias("f"))
    two = F.size("f") == 2
    size = F.col("f")[0].try_cast("bigint")
    rejects = parts.where(~two | size.isNull()).select("line")
    rows = parts.where(two & size.isNotNull()).select(size.alias("size"), F.col("f")[1].alias("key"))
    rows = rows.where(~F.col("key").endswith("/"))
    rows = rows.withColumn("sha", F.split_part(F.col("key"), F.lit("/"), F.lit(3)))
    keep = F.col("size") <= F.lit(max_bytes)
    if blocked:
        keep = keep & ~F.col("sha").isin(list(blocked))
    return rows.select("key", "size", "sha", keep.alias("keep")), rejects


def oversized_keys(listing: DataFrame, max_bytes: int = MAX_LOG_BYTES) -> DataFrame:
    """Distinct listed keys of files over `max_bytes`."""
    files, _ = screen_log_files(listing, None, max_bytes)
    return files.where(F.col("size") > F.lit(max_bytes)).select("key").distinct()


def listing_key(sha: Column, job_id: Column, file_name: Column,
                prefix: str = LISTING_KEY_PREFIX) -> Column:
    """Object key under which a log file is listed."""
    return F.concat(F.lit(prefix), F.concat_ws("/", sha, job_id, file_name))
