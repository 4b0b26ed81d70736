"""Secrets in text, with corpus-wide ownership of every value.

A pattern cannot tell a live credential from the sample key of a manual. How
a value is spread can: the example is found with many owners, the live one
with its owner alone. Each candidate's hash is counted by distinct owners and
distinct repositories over the whole corpus, and each finding is labelled.

Besides the patterns, long random-looking strings are candidates, and so are
bare words of letters and digits, which count if the same value stands behind
a pattern anywhere in the corpus. Both are findings only if their value is live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import Scratch
from vitrine.session import ship_package

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
BARE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z+/_-]*+[0-9][A-Za-z0-9+/_-]*+")  # a word with a digit
KINDS = ("assign", "access", "hex", "random", "known")

FOUND = "array<struct<kind: int, start: int, end: int, value: binary>>"


def _random_looking(value: str) -> bool:
    """Digits, small and capital letters, and at least 3.5 bits a character."""
    if not (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)):
        return False
    n = len(value)
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values()) >= 3.5


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(kind, start, end, value) of every candidate, by start, then kind."""
    found = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [(0, m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(1, m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(2, m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    bare = []
    for m in BARE.finditer(text):
        word = m[0]
        if len(word) < 8 or not re.search("[A-Za-z]", word) or any(s < m.end() and m.start() < e for _, s, e, _ in found):
            continue
        bare.append((3 if len(word) >= 20 and _random_looking(word) else 4, m.start(), m.end(), word))
    return sorted(found + bare)


def _identity(value: str) -> bytes:
    """Hash of a value, without the dots and padding that may follow it."""
    return hashlib.blake2b(value.rstrip(".=").encode(), digest_size=16).digest()


def _scan(batches):
    for batch in batches:
        rows = []
        for text in batch.column(1):
            rows.append([{"kind": k, "start": s, "end": e, "value": _identity(v)}
                         for k, s, e, v in candidates(text.as_py() or "")])
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.binary())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array(rows, kind)],
                                         ["id", "repository", "owner", "found"])


def scan_secrets(docs: DataFrame, repository: Column, owner: Column, id_col: str = "doc_id",
                 text_col: str = "text", max_owners: int = 3, max_repositories: int = 10) -> DataFrame:
    """Findings of every document.

    Returns ``id, findings`` with one row per input row. ``findings`` is an
    array, by start and kind, of ``start, end`` (code points, end exclusive),
    ``kind`` (assign, access, hex, random, known), ``owners``, ``repositories``
    (how many hold the value) and ``live``. A value of one owner is live,
    however often that owner copies it; a value of several is live up to
    ``max_owners`` owners and ``max_repositories`` repositories, and a widely
    copied example beyond. Values themselves are never returned. Random-looking
    strings and known values that stand bare are left out unless live, as are
    bare words that no pattern finds anywhere. A null or empty text has no
    findings; a null owner or repository counts as one of its own. Ids are
    unique and not null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "secrets")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(repository.cast("string"), F.lit("\0")).alias("repository"),
                       F.coalesce(owner.cast("string"), F.lit("\0")).alias("owner"))
    id_type = rows.schema["id"].dataType.simpleString()
    scanned = scratch.keep(rows.mapInArrow(_scan, f"id {id_type}, repository string, owner string, found {FOUND}"))
    each = scanned.where(F.size("found") > 0).select("id", "repository", "owner", F.inline("found"))
    kind = F.min("kind").alias("kind")
    spread = (each.groupBy("value", "owner", "repository").agg(kind)
              .groupBy("value", "owner").agg(F.count("*").alias("n"), kind)
              .groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"), kind)
              .where("kind < 4").drop("kind"))
    few = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    judged = each.join(spread, "value").withColumn("live", (F.col("owners") == 1) | few)
    finding = F.struct("start", F.col("kind").alias("rank"), "end", "owners", "repositories", "live")
    findings = (judged.where((F.col("kind") < 3) | F.col("live")).groupBy("id")
                .agg(F.sort_array(F.collect_list(finding)).alias("findings")))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform("findings", lambda f: F.struct(
        f.start.alias("start"), f.end.alias("end"), names[f["rank"]].alias("kind"),
        f.owners.alias("owners"), f.repositories.alias("repositories"), f.live.alias("live")))
    return scratch.result(scanned.select("id").join(findings, "id", "left")
                          .select("id", F.coalesce(named, F.array()).alias("findings")))


def spans(findings: Column) -> Column:
    """Findings as comma-joined kind:start:end."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")


def redacted(text: Column, findings: Column, mark: str = "<secret>") -> Column:
    """The text with each run of overlapping live findings replaced by ``mark``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(s, f):
        fresh = f.start >= s.at
        kept = F.when(fresh, F.concat(s.out, F.substring(text, s.at + 1, f.start - s.at), F.lit(mark))).otherwise(s.out)
        return F.struct(kept.alias("out"), F.greatest(s.at, f.end).alias("at"))

    live = F.filter(findings, lambda f: f.live)
    return F.when(F.size(live) == 0, text).otherwise(F.aggregate(
        live, start, step, lambda s: F.concat(s.out, F.substring(text, s.at + 1, F.lit(2**31 - 1)))))
