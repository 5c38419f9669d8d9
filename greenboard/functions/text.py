"""String helpers used across the operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RELEASE_MARKER = "release://"
STAGING_SUFFIX = " (staging)"
TEAM_TAG_PREFIX = "team:"
FLAKY_TAG = "flaky"
UNKNOWN_OWNER = "unknown"


def first_line(text: Column) -> Column:
    """Text up to (not including) the first newline; unchanged otherwise."""
    return F.substring_index(text, "\n", 1)


def sha_short(sha: Column, n: int = 6) -> Column:
    """The first `n` characters of a commit sha."""
    return F.substring(sha, 1, n)


def state_key(test_name: Column) -> Column:
    """Key of a test's external state document: every '/' becomes '_'."""
    return F.replace(test_name, F.lit("/"), F.lit("_"))


def base_name(path: Column) -> Column:
    """Last '/'-separated part of a path."""
    return F.substring_index(path, "/", -1)


def is_release_test(test_name: Column) -> Column:
    """True when the test name carries the release marker anywhere."""
    return F.instr(test_name, RELEASE_MARKER) > 0


def owner_or_unknown(owner: Column) -> Column:
    """Old-format rows carry no owner; they count as owned by 'unknown'."""
    return F.coalesce(owner, F.lit(UNKNOWN_OWNER))


def is_unknown_owner(owner: Column) -> Column:
    """Owner equal to 'unknown' ignoring letter case (null stays null)."""
    return F.lower(owner) == F.lit(UNKNOWN_OWNER)


def last_team_tag(tags: Column) -> Column:
    """Owner from a tag list: the last tag starting with 'team:', with every
    'team:' occurrence removed; null when the list has no such tag."""
    team_tags = F.filter(tags, lambda t: t.startswith(TEAM_TAG_PREFIX))
    last = F.try_element_at(team_tags, F.lit(-1))
    return F.replace(last, F.lit(TEAM_TAG_PREFIX), F.lit(""))


def has_flaky_tag(tags: Column) -> Column:
    """True when some tag equals 'flaky' exactly; false for a null list."""
    return F.coalesce(F.array_contains(tags, FLAKY_TAG), F.lit(False))
