"""Secrets in texts, with weak candidates confirmed by the parts that belong to them.

A credential has up to three parts: who (an access key id, a user name), what
(a secret) and where (an address that takes them). Some secrets are plain from
their form and always count. Others, such as a short password or a random-looking
word, mean little alone. So every text yields its parts with their positions,
and an interval join brings together the parts that share a scope: one paragraph,
and no further apart than ``REACH`` characters. Weak candidates count only where
it finds a complementary part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palettespark.llm.shared import stored

#: Kinds that always count, kinds that need a complementary part, and addresses, which are never reported themselves.
CERTAIN = ("assign", "access", "hex")
WEAK = ("login", "pass", "random")
KINDS = (*CERTAIN, *WEAK, "endpoint")
#: Who and where a secret belongs to.
WHO, WHERE = ("access", "login"), ("endpoint",)
REACH = 200

SET_TO = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = re.compile(rf"(?ai)(password|passwd|secret|token|api_?key){SET_TO}([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LOGIN = re.compile(rf"""(?ai)\b(user|username|login|account|client_?id){SET_TO}([^\s"',;:=]+)""")
PASS = re.compile(rf"""(?ai)\b(pass|pwd|passphrase|password|passwd|secret|token|api_?key|private_?key|auth_?key){SET_TO}([^\s"',;]+)""")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}")
ENDPOINT = re.compile(r"""[A-Za-z][A-Za-z0-9+.-]*://(?:([^\s/:@"'<>]+):([^\s/@"'<>]+)@)?[^\s"'<>]+""")

PARTS = "array<struct<kind: string, start: int, end: int, low: int, high: int>>"


def certain_parts(text: str, lower: str) -> list[tuple[str, int, int]]:
    """Spans that are secrets by their form alone. ``lower`` is the text in lower case, to rule patterns out fast."""
    found = []
    if any(word in lower for word in ("password", "passwd", "secret", "token", "apikey", "api_key")):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def weak_parts(text: str, lower: str, certain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Values that may be part of a credential, and addresses; none overlaps a certain span or another part."""
    found, taken = [], bytearray(len(text))

    def mark(start: int, end: int) -> None:
        taken[start:end] = b"\1" * (end - start)

    def add(kind: str, start: int, end: int) -> None:
        if 1 not in taken[start:end]:
            found.append((kind, start, end))
            mark(start, end)

    for _, start, end in certain:
        mark(start, end)

    if "://" in text:
        for m in ENDPOINT.finditer(text):
            if m[1]:  # an address that names its user and password
                add("login", *m.span(1))
                add("pass", *m.span(2))
                add("endpoint", m.end(2) + 1, m.end())
            else:
                add("endpoint", *m.span())
    if any(word in lower for word in ("user", "login", "account", "client")):
        for m in LOGIN.finditer(text):
            add("login", *m.span(2))
    if found or any(kind in WHO for kind, *_ in certain):
        for m in PASS.finditer(text):
            add("pass", *m.span(2))
        for m in RANDOM.finditer(text):
            add("random", *m.span())
    return found


def scope(text: str, start: int, end: int) -> tuple[int, int]:
    """How far the parts of a credential may lie from the span: to the next blank lines, ``REACH`` characters at most."""
    low, high = max(0, start - REACH), end + REACH
    above, below = text.rfind("\n\n", low, start), text.find("\n\n", end, high)
    return (low if above < 0 else above), (high if below < 0 else below)


def parts_of(text) -> Column:
    """All parts of a text column as ``PARTS``."""
    @F.pandas_udf(PARTS)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            every = []
            for text in texts:
                text = text or ""
                lower = text.lower()
                certain = certain_parts(text, lower)
                parts = certain + weak_parts(text, lower, certain)
                every.append([{"kind": k, "start": s, "end": e, "low": low, "high": high}
                              for k, s, e in parts for low, high in (scope(text, s, e),)])
            yield pd.Series(every)
    return found(text)


def linked_parts(parts: DataFrame) -> DataFrame:
    """Pairs of a secret and another part of its credential: row, secret and other (kind, start, end), distance.

    ``parts`` has a row per part: row (of its document), kind, start, end, low
    and high. Each scope is entered in the stretches of ``REACH`` characters
    that it touches, and each secret in the one where it starts. So a pair meets
    once, and a long text full of parts is shared out by position.
    """
    span = F.struct("kind", "start", "end")
    cells = F.sequence(F.floor(F.col("low") / REACH), F.floor(F.col("high") / REACH))
    others = parts.where(F.col("kind").isin(*WHO, *WHERE)).select("row", span.alias("other"), "low", "high", F.explode(cells).alias("cell"))
    secrets = parts.where(~F.col("kind").isin(*WHO, *WHERE)).select("row", span.alias("secret"), F.floor(F.col("start") / REACH).alias("cell"))
    met = secrets.join(others, ["row", "cell"]).where("secret.start >= low and secret.start <= high")
    apart = F.greatest(F.col("other.start") - F.col("secret.end"), F.col("secret.start") - F.col("other.end"))
    return met.select("row", "secret", "other", apart.alias("distance"))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by ``secrets``, an array of (start, rank, kind, end, who, where) ordered by start, then kind.

    Positions count characters; rank is the kind's place in ``KINDS``. ``who``
    and ``where`` are the start and end of the nearest user and address in scope
    of a secret, or null. Spans of the ``CERTAIN`` kinds are always there. A weak
    secret (``pass``, ``random``) is there if its scope has a user, an access key id or
    an address, and a ``login`` if its scope has a secret of any kind.

    One row per input row, with all other columns (but those named secrets and
    text) as they are. Null and empty texts have no secrets.
    """
    kept = [c for c in documents.columns if c not in ("text", "secrets")]
    facts = F.struct(*kept) if kept else F.lit(None)
    marked = stored(documents.select(facts.alias("facts"), F.monotonically_increasing_id().alias("row"), parts_of("text").alias("parts")), "parts")
    with_others = F.exists("parts", lambda p: p["kind"].isin(*WHO, *WHERE)) & F.exists("parts", lambda p: ~p["kind"].isin(*WHO, *WHERE))
    links = stored(linked_parts(marked.where(with_others).select("row", F.inline("parts"))), "links")

    nearest = lambda kinds: F.min(F.when(F.col("other.kind").isin(*kinds), F.struct("distance", "other.start", "other.end")))
    place = lambda best: F.when(F.col(best).isNotNull(), F.struct(F.col(best)["start"].alias("start"), F.col(best)["end"].alias("end")))
    nowhere = F.lit(None).cast("struct<start: int, end: int>")
    secrets = (links.groupBy("row", F.col("secret").alias("span")).agg(nearest(WHO).alias("who"), nearest(WHERE).alias("at"))
               .select("row", "span", place("who").alias("who"), place("at").alias("where")))
    logins = links.where("other.kind = 'login'").select("row", "other", nowhere, nowhere)
    certain = (marked.select("row", F.explode("parts").alias("p")).where(F.col("p.kind").isin(*CERTAIN))
               .select("row", F.struct("p.kind", "p.start", "p.end"), nowhere, nowhere))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("span.kind")).cast("int")
    spans = secrets.union(logins).union(certain).groupBy("row", "span").agg(F.max("who").alias("who"), F.max("where").alias("where"))
    every = (spans.groupBy(F.col("row").alias("of")).agg(F.array_sort(F.collect_list(
        F.struct("span.start", rank.alias("rank"), "span.kind", "span.end", "who", "where"))).alias("secrets")))
    joined = marked.join(every, F.col("row") == F.col("of"), "left")
    none = F.array().cast(every.schema["secrets"].dataType)
    return joined.select(*([F.col("facts")[c].alias(c) for c in kept]), F.coalesce("secrets", none).alias("secrets"))
