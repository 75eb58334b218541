"""Secret scans: credentials in texts, the multipart ones included.

Some findings are certain alone: an assignment to a password or token, an access
key id, a long hexadecimal string. Others are weak: a user name, a random-looking
string, an address. A weak candidate is reported only if the parts that complete
it to a credential stand close by in the same scope.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How far apart, in code points, the parts of one credential may stand.
REACH = 200

#: Kinds of findings, in the order in which they are listed at one position.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
BASE = KINDS[:3]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", re.I | re.A)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}")
ENDPOINT = re.compile(r"""\b(?:https?|postgres(?:ql)?|mysql|redis|amqp|s3)://[^\s"'<>]+|\b(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[\w.:-]{4,}""", re.I | re.A)
SCOPE = re.compile(r"\n\s*\n")

#: What each part plays in a credential.
ROLES = {"assign": "secret", "hex": "secret", "access": "identifier"}


def certain(text: str) -> list[tuple[int, int, str]]:
    """Findings that need no other part, leftmost and without overlaps within a kind."""
    return ([(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
            + [(*m.span(), "access") for m in ACCESS.finditer(text)]
            + [(*m.span(), "hex") for m in HEX.finditer(text)])


def weak(text: str) -> list[tuple[int, int, str]]:
    """Candidates that mean nothing alone."""
    mixed = lambda s: s != s.lower() and s != s.upper()
    return ([(*m.span(), "identifier") for m in IDENTIFIER.finditer(text)]
            + [(*m.span(), "secret") for m in RANDOM.finditer(text) if mixed(m[0])]
            + [(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)])


class Parts:
    """Spans of one role, to be joined by interval with the spans of another."""

    def __init__(self, spans: list[tuple[int, int]]):
        # Starts and ends are both ascending once spans inside others are left out.
        self.spans: list[tuple[int, int]] = []
        for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
            if not self.spans or end > self.spans[-1][1]:
                self.spans.append((start, end))
        self.starts, self.ends = [s for s, _ in self.spans], [e for _, e in self.spans]

    def near(self, low: int, high: int) -> bool:
        """Does any span touch the interval from ``low`` to ``high``?"""
        return bisect_left(self.ends, low) < bisect_right(self.starts, high)


def linked(text: str, sure: list[tuple[int, int, str]], reach: int) -> list[tuple[int, int, str]]:
    """The weak candidates that their complementary parts stand beside.

    A weak identifier needs a certain secret, or any secret and an endpoint; a
    weak secret likewise needs an identifier. An endpoint needs one of each.
    """
    known = Parts([x[:2] for x in sure])
    found = [x for x in weak(text) if not known.near(x[0] + 1, x[1] - 1)]
    if not found:
        return []
    parts = defaultdict(list)
    for start, end, kind in found:
        parts[kind, "any"].append((start, end))
    for start, end, kind in sure:
        parts[ROLES[kind], "any"].append((start, end))
        parts[ROLES[kind], "sure"].append((start, end))
    joined = {k: Parts(parts[k]) for k in [(r, s) for r in ("identifier", "secret", "endpoint") for s in ("any", "sure")]}
    borders = [0, *(m.start() for m in SCOPE.finditer(text)), len(text)]
    out = []
    for start, end, kind in found:
        scope = bisect_right(borders, start, hi=len(borders) - 1)
        around = max(start - reach, borders[scope - 1]), min(end + reach, borders[scope])
        beside = lambda role, how="any": joined[role, how].near(*around)
        other = {"identifier": "secret", "secret": "identifier"}.get(kind)
        if (beside(other, "sure") or beside(other) and beside("endpoint")) if other else beside("identifier") and beside("secret"):
            out.append((start, end, kind))
    return out


def find(text: str | None, reach: int = REACH) -> list[dict]:
    """All findings in one text, by start and then kind."""
    if not text:
        return []
    sure = certain(text)
    order = sorted(sure + linked(text, sure, reach), key=lambda x: (x[0], KINDS.index(x[2])))
    return [{"kind": kind, "start": start, "end": end} for start, end, kind in order]


SPANS = "array<struct<kind: string, start: int, end: int>>"


def secret_spans(text: str = "text", reach: int = REACH) -> Column:
    """The secrets in column ``text``: kind, start and end in code points, end exclusive.

    Null and empty texts have none. Every text is searched whole.
    """
    @F.pandas_udf(SPANS)
    def each(column: pd.Series) -> pd.Series:
        return column.map(lambda t: find(t, reach), na_action=None)

    return each(F.col(text))


def scan_secrets(documents: DataFrame, reach: int = REACH) -> DataFrame:
    """One row (doc_id, secrets) per document, repeated rows and null ids included; other columns are ignored."""
    return documents.select("doc_id", secret_spans("text", reach).alias("secrets"))


def mask_secrets(documents: DataFrame, mask: str = "[secret]", reach: int = REACH) -> DataFrame:
    """``documents`` with every finding replaced by ``mask``; overlapping findings become one. Texts without any stay as they are."""
    @F.pandas_udf("string")
    def masked(column: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            out, done = [], 0
            for start, end in Merged(find(text, reach)):
                out += [text[done:start], mask]
                done = end
            return "".join([*out, text[done:]]) if out else text
        return column.map(one, na_action="ignore").astype(object)

    return documents.withColumn("text", masked("text"))


class Merged:
    """The stretches that findings cover."""

    def __init__(self, findings: list[dict]):
        self.findings = findings

    def __iter__(self):
        start = end = None
        for x in self.findings:
            if end is not None and x["start"] <= end:
                end = max(end, x["end"])
                continue
            if end is not None:
                yield start, end
            start, end = x["start"], x["end"]
        if end is not None:
            yield start, end
