"""Secrets in texts: known key formats, and literals assigned to sensitive names.

Key formats are found by patterns. Beyond them, a small lexer reads source and
configuration syntax (`name = "literal"`, `name: literal`, `"name": "literal"`,
`name: type = "literal"`, `name => 'literal'`, `NAME=literal`) into pairs of a name and a literal or
another name. Names given another name's value pass it on, so a literal counts
for every name that it reaches. Each literal is scored by the most sensitive
of its names and by its own look, and those above a threshold are reported.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of findings, in the order in which findings with equal starts are listed.
KINDS = ("assign", "access", "hex", "literal")
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: name, operator, and a quoted or bare value on the same line. A bare word
#: that is itself assigned to is no value; it may be the type of the name before
#: it, or a name of its own.
TYPE = r"""[&*\[\]]*+(?:'\w++[ \t]++)?[A-Za-z_$][\w.$-]*+(?:[ \t]*+[|?!<\[][\w.$<>\[\],|?!&* \t-]*+)?"""
ASSIGNMENT = re.compile(
    r"""(?<![\w.$-])["']?(?P<name>[A-Za-z_$][\w.$-]*+)["']?[ \t]*"""
    rf"""(?::[ \t]*(?P<type>{TYPE})[ \t]*(?==(?![=>])))?"""
    r"""(?::=|=>|=(?!=)|:(?!:))[ \t]*"""
    r"""(?:"(?P<double>[^"\n]*)"|'(?P<single>[^'\n]*)'|(?![\w.$-]+[ \t]*[:=]\s)(?P<bare>[^\s"',;(){}\[\]]+))""")
NAME = re.compile(r"[A-Za-z_$][\w.$-]*\Z")
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
#: How sensitive a part of a name makes it, from 0 to 1. "key" alone names
#: many harmless things; QUALIFIED gives it full weight beside these parts.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.7, "secret": 1.0,
             "token": 0.9, "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "auth": 0.6, "bearer": 0.8,
             "key": 0.4, "salt": 0.6, "signature": 0.5}
QUALIFIED = {"api", "access", "private", "secret", "encryption", "signing", "master", "account", "service"}
#: Literals that stand for a value instead of being one.
PLACEHOLDER = re.compile(r"\$\{|\{\{|<[^>]*>|\A\$|example|changeme|placeholder|your[_-]|xxxx|\*\*\*|redacted|\A(.)\1*\Z",
                         re.IGNORECASE)
THRESHOLD = 0.6


def name_score(name: str) -> float:
    """How sensitive a name sounds, from 0 to 1."""
    parts = [p.lower() for p in NAME_PARTS.findall(name)]
    score = max([SENSITIVE.get(p, 0.0) for p in parts], default=0.0)
    return 1.0 if "key" in parts and QUALIFIED.intersection(parts) else score


def literal_score(literal: str) -> float:
    """How much a literal looks like a secret, from 0 to 1: long enough, no
    placeholder, no spaces, and varied characters."""
    if len(literal) < 8 or re.search(r"\s", literal) or PLACEHOLDER.search(literal):
        return 0.0
    counts = Counter(literal)
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    classes = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"))
    return min(1.0, bits / 3) * (1.0 if classes > 1 else 0.5)


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name and look like secrets."""
    literals: dict[str, list[tuple[int, int]]] = {}
    passed: dict[str, set[str]] = {}
    for m in ASSIGNMENT.finditer(text):
        group = next(g for g in ("double", "single", "bare") if m[g] is not None)
        if group == "bare" and NAME.match(m[group]):
            passed.setdefault(m[group], set()).add(m["name"])
        literals.setdefault(m["name"], []).append(m.span(group))
        if m["type"] and NAME.match(m["type"]):
            literals.setdefault(m["type"], []).append(m.span(group))
            if group == "bare" and NAME.match(m[group]):
                passed[m[group]].add(m["type"])
    if not literals:
        return []
    scores = {name: name_score(name) for name in {*literals, *passed}}
    waiting = [name for names in passed.values() for name in names if scores[name]]
    givers: dict[str, list[str]] = {}
    for giver, takers in passed.items():
        for taker in takers:
            givers.setdefault(taker, []).append(giver)
    while waiting:  # a name is as sensitive as the most sensitive name that takes its value
        taker = waiting.pop()
        for giver in givers.get(taker, ()):
            if scores[giver] < scores[taker]:
                scores[giver] = scores[taker]
                waiting.append(giver)
    return [(a, b) for name, spans in literals.items() if scores[name] for a, b in spans
            if text[a:b] not in literals and scores[name] * literal_score(text[a:b]) >= THRESHOLD]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All findings (kind, start, end) of a text by start, then kind, in code
    points. A pattern's matches that are too short are dropped after the
    search, so they still take up their part of the text. A literal that a
    pattern covers already isn't repeated."""
    found = [(kind, m.start(), m.end()) for kind, (pattern, group, least) in PATTERNS.items()
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    if "=" in text or ":" in text:
        covered = sorted((a, b) for _, a, b in found)
        starts, reach = [a for a, _ in covered], [0, *accumulate((b for _, b in covered), max)]
        found += [("literal", a, b) for a, b in set(assigned_secrets(text)) if reach[bisect_right(starts, a)] < b]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def secret_spans(text: Column) -> Column:
    """Findings of a text column: an array of (kind, from, to), code points,
    end exclusive. A null text counts as empty."""
    spans = pa.list_(pa.struct([("kind", pa.string()), ("from", pa.int64()), ("to", pa.int64())]))

    @F.arrow_udf("array<struct<kind: string, `from`: long, `to`: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "from": a, "to": b} for k, a, b in find_secrets(t.as_py() or "")]
                         for t in texts], spans)

    return scan(text)


def redact(text: str, mask: str = "[secret]") -> str:
    """The text with the findings replaced by `mask`, overlapping ones by one."""
    out, at = [], 0
    for _, a, b in find_secrets(text):
        if a >= at:
            out += [text[at:a], mask]
        at = max(at, b)
    return "".join([*out, text[at:]])


def without_secrets(text: Column) -> Column:
    """A text column with its secrets masked; null stays null."""
    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if t.as_py() is None else redact(t.as_py()) for t in texts], pa.string())

    return clean(text)


def scan_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id and the `findings` in its whole text.
    Null and empty texts have none; ids may be null or repeat; other columns
    are ignored."""
    return docs.select(F.col(id_col), secret_spans(F.col(text_col)).alias("findings"))
