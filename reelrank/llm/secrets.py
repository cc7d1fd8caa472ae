"""Secret scans that look at every distinct content once per version of the rules.

A version of a file is known by the SHA-256 of its content.  A ledger in
shared storage lists which contents have been scanned under which rules, with
what was found.  A scan reads only contents that the ledger lacks and then
joins the findings back to every path that has, or had, that content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.tables import read_table
from reelrank.storage import exists, join_path, materialise, materialise_keyed, new_run_folder

# Changes with any rule, so that old contents are scanned again.
RULES_VERSION = "1"
KINDS = ("assign", "access", "hex")
# Kind, pattern, and the group with its least length.  ASCII: only a-z and A-Z match in either case.
RULES = (
    ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.I | re.A), 1, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
# What every secret matches, whatever its length.
MAY_BE_SECRET = "|".join(f"(?i:{pattern.pattern})" if pattern.flags & re.I else pattern.pattern for _, pattern, *_ in RULES)
FINDING = "struct<kind: string, start: int, end: int>"


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points, end exclusive) of every secret, by start and then kind."""
    found = [
        (match.start(), rank, match.end())
        for rank, (_, pattern, group, least) in enumerate(RULES)
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    ]
    return [(KINDS[rank], start, end) for start, rank, end in sorted(found)]


def _blob(text: str = "text") -> Column:
    """The address of a content; a null content is empty."""
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256)


def _scan(contents: DataFrame) -> DataFrame:
    """``blob, findings`` of every row of ``blob, text``."""

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [[dict(zip(("kind", "start", "end"), x)) for x in secrets_in(text or "")] for text in frame["text"]]
            yield pd.DataFrame({"blob": frame["blob"], "findings": found})

    return contents.mapInPandas(scan, f"blob string, findings array<{FINDING}>")


def scan_versions(versions: DataFrame, ledger: str, rules_version: str = RULES_VERSION) -> DataFrame:
    """Scan what the ledger has not seen and return the findings of every version.

    ``versions`` has one row per version of a file, with its id in ``doc_id``
    and its content in ``text``; ``ledger`` is a folder that the scans share
    (made when absent).  Returns one row per input row: ``doc_id``, ``blob``
    and ``findings`` (kind, start and end in code points; empty where there
    are none, as in null and empty contents).  Other columns are ignored.
    """
    spark = versions.sparkSession
    stored = materialise_keyed(versions.select("doc_id", _blob().alias("blob"), "text"), "versions")
    paths = stored.select("row_key", "doc_id", "blob")
    # One row of each new content carries it to the scan, whatever its id.
    carriers = paths.groupBy("blob").agg(F.min("row_key").alias("row_key"))
    scans = join_path(ledger, "scans")
    if exists(spark, scans):
        carriers = carriers.join(spark.read.parquet(scans).where(F.col("rules") == rules_version).select("blob"), "blob", "left_anti")
    carriers = materialise(carriers.select("row_key"), "new-contents")
    idle = materialise(paths.select("row_key").join(carriers, "row_key", "left_anti"), "known-contents")
    # Contents are long and keys short: the shorter list of keys joins. Every row is in one of them, so both choose the same rows.
    fewer_idle = idle.count() < carriers.count()
    contents = stored.join(idle, "row_key", "left_anti") if fewer_idle else stored.join(carriers, "row_key", "left_semi")
    scanned = _scan(contents.select("blob", "text")).withColumn("rules", F.lit(rules_version))
    scanned.write.mode("append").parquet(scans)
    found = spark.read.parquet(scans).where((F.col("rules") == rules_version) & (F.size("findings") > 0))
    found = materialise(found.select("blob", "findings").dropDuplicates(["blob"]), "secret-findings")
    none = F.array().cast(f"array<{FINDING}>")
    return paths.join(found, "blob", "left").select("doc_id", "blob", F.coalesce("findings", none).alias("findings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all ``documents``, with a ledger of this run's own."""
    found = scan_versions(read_table(spark, data_dir, "documents"), new_run_folder(spark, "secret-ledger"))
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    kinds = F.transform("findings", lambda x: x["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))


def redact_secrets(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Replace every secret in ``text`` by its kind in brackets.

    ``found`` is the result of ``scan_versions`` for the same rows.  Columns
    and rows stay; ``n_chars`` follows the new text where there is such a column.
    """

    @F.pandas_udf("string")
    def redact(texts: pd.Series, findings: pd.Series) -> pd.Series:
        def one(text: str | None, spans: list) -> str | None:
            if text is None:
                return None
            parts, end = [], 0
            for span in spans:
                if span["start"] >= end:
                    parts += [text[end : span["start"]], f"[{span['kind'].upper()}]"]
                end = max(end, span["end"])
            return "".join([*parts, text[end:]])

        return pd.Series([one(*x) for x in zip(texts, findings)])

    # All columns travel in one, so none can clash with those that are added here.
    rows = docs.select(F.struct("*").alias("row"))
    suspect = F.coalesce(F.col("row.text").rlike(MAY_BE_SECRET), F.lit(False))
    # Only texts that may hold a secret are moved.  The address of the content joins, so rows that repeat an id keep their own.
    known = found.where(F.size("findings") > 0).select("blob", "findings").dropDuplicates(["blob"])
    suspects = rows.where(suspect).withColumn("blob", _blob("row.text")).join(known, "blob", "left")
    text = F.when(F.col("findings").isNull(), F.col("row.text")).otherwise(redact(F.col("row.text"), F.coalesce("findings", F.array())))
    suspects = suspects.select("row", "findings", text.alias("clean"))
    columns = {name: F.col("row").getField(name) for name in docs.columns} | {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        length = F.when(F.col("findings").isNull(), columns["n_chars"]).otherwise(F.length("clean"))
        columns["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return rows.where(~suspect).select("row.*").unionByName(suspects.select(*[column.alias(name) for name, column in columns.items()]))
