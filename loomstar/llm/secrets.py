"""Credentials in text, judged by who else in the corpus has them.

Patterns find candidates in every text: assigned secrets, access key ids and long
hexadecimal strings, and besides these other long mixed strings. Each candidate's
hash is then counted over the whole corpus by distinct repository and by distinct
owner. A value that many owners have is a widely copied example; one that a single
few have is a live-looking credential, also if its text was copied to another owner.
Mixed strings, which alone would raise many false alarms, are reported only in the
latter case.

Null text is empty text. Texts are read whole, and every row gets a result, also
repeated ones. A missing owner or repository counts as one more owner or repository.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.session import stored

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIXED = re.compile(r"[A-Za-z0-9+/_-]{24,}")
SHORTEST_ASSIGNED = 12
#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "mixed")
SPAN = "struct<start: int, kind: int, end: int, value: long>"
REPORTED_SPAN = ("struct<kind: string, start: int, end: int, owners: long, repositories: long, "
                 "widely_copied: boolean>")


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, hash of the value) of all candidates in ``text``, in code points, in order."""
    found = []
    if "=" in text or ":" in text:
        found = [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    known = list(found)
    for m in MIXED.finditer(text):
        value = m[0]
        if (any(c.isdigit() for c in value) and value.lower() != value != value.upper()
                and not any(a < m.end() and m.start() < b for a, _, b, _ in known)):
            found.append((m.start(), 3, m.end(), value))
    return sorted((a, kind, b, xxhash.xxh64_intdigest(value.encode(), 7) >> 1) for a, kind, b, value in found)


def scan(docs: DataFrame, columns: list[str], owner: str, repository: str) -> DataFrame:
    """A stored table of ``columns`` of ``docs`` as struct ``doc``, with owner, repository, candidates and row_id."""
    kept = docs.select(F.struct(*columns).alias("doc"), F.col(owner).cast("string").alias("owner"),
                       F.col(repository).cast("string").alias("repository"), "text")

    @F.pandas_udf(f"array<{SPAN}>")
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series([[dict(zip(("start", "kind", "end", "value"), span, strict=True))
                              for span in candidates(text or "")] for text in series])

    return stored(kept.withColumn("spans", spans("text")).drop("text")
                  .withColumn("row_id", F.monotonically_increasing_id()), "secret-candidates", "zstd")


def judge(scanned: DataFrame, copied_by: int) -> DataFrame:
    """(row_id, found): the reported spans of each row that has any, in order."""
    spans = scanned.where(F.size("spans") > 0).select("row_id", "owner", "repository", F.explode("spans").alias("span"))
    owned = (spans.select(F.col("span.value").alias("value"), F.coalesce("owner", F.lit("")).alias("owner"),
                          F.coalesce("repository", F.lit("")).alias("repository")).distinct())
    by_owner = owned.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    counts = by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = spans.withColumn("value", F.col("span.value")).join(stored(counts, "secret-owners"), "value")
    names = F.array(*map(F.lit, KINDS))
    reported = judged.where((F.col("span.kind") < 3) | (F.col("owners") < copied_by)).select(
        "row_id", "span.start", "span.kind", "span.end", "owners", "repositories")
    return reported.groupBy("row_id").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories"))),
        lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                           s["owners"].alias("owners"), s["repositories"].alias("repositories"),
                           (s["owners"] >= copied_by).alias("widely_copied"))).alias("found"))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", copied_by: int = 5) -> DataFrame:
    """(doc_id, found) for every row; ``found`` lists its secrets by start.

    Each has kind, start and end (code points, end exclusive), the numbers of owners and repositories
    with that value, and whether at least ``copied_by`` owners have it.
    """
    scanned = scan(docs, ["doc_id"], owner, repository)
    none = F.array().cast(f"array<{REPORTED_SPAN}>")
    return (scanned.select("row_id", "doc.doc_id").join(judge(scanned, copied_by), "row_id", "left")
            .select("doc_id", F.coalesce("found", none).alias("found")))


def mask_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", copied_by: int = 5,
                 mask: str = "<secret>") -> DataFrame:
    """``docs`` with ``mask`` in place of every secret that is no widely copied example; n_chars follows the text."""
    scanned = scan(docs, docs.columns, owner, repository)
    live = judge(scanned, copied_by).select(
        "row_id", F.filter("found", lambda s: ~s["widely_copied"]).alias("found")).where(F.size("found") > 0)
    rows = scanned.select("row_id", "doc").join(live, "row_id", "left")

    @F.pandas_udf("string")
    def masked(texts: pd.Series, found: pd.Series) -> pd.Series:
        def without(text: str, spans: list[dict]) -> str:
            parts, at = [], 0
            for span in spans:
                if span["start"] >= at:
                    parts += [text[at:span["start"]], mask]
                at = max(at, span["end"])
            return "".join([*parts, text[at:]])
        return pd.Series([without(*pair) for pair in zip(texts, found, strict=True)])

    clean = rows.where("found IS NULL").select("doc.*")
    changed = rows.where("found IS NOT NULL").select("doc.*", F.col("found").alias("_found"))
    changed = changed.withColumn("text", masked("text", "_found"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.union(changed.select(docs.columns))
