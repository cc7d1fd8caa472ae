"""Cleaning and packing a training corpus, in stages that are written one after another.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
stage before kept, and returns them with the columns of ``documents``; the
last returns the packed pieces.

In all stages a null text counts as empty, and an empty text is kept: it is
neither toxic nor a leak, though all but one are near copies of each other.
Rows are told apart even if they share an id or have none, and an empty table
stays empty.  Extra columns are handed on, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.decontamination import find_benchmark_leaks
from reelrank.llm.packing import pack_texts, word_tokenizer_path
from reelrank.llm.secrets import redact_secrets, scan_versions
from reelrank.llm.simhash import near_duplicates
from reelrank.llm.toxicity import LEAST_SCORE, score_toxicity, train_toxicity
from reelrank.sources.tables import read_table
from reelrank.storage import join_path, materialise, materialise_keyed, new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labels, does not reject; repeated rows share their fate."""
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    # Columns of a document travel in one, so that none is replaced by a score.
    rows = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return rows.where(F.col("toxicity") < LEAST_SCORE).select("row.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document in column ``row``, with a number in ``row_key`` that no other has."""
    return materialise_keyed(docs.select(F.struct("*").alias("row")), "documents")


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose ``row_key`` is not among ``dropped``."""
    return keyed.join(materialise(dropped, "dropped-rows"), "row_key", "left_anti").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, that with the smallest id, of each group of near copies; a row without an id only if none has one."""
    keyed = _numbered(docs)
    groups = near_duplicates(keyed.select("row_key", "row.text"), id_column="row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    members = groups.join(keyed.select("row_key", "row.doc_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return _without(keyed, keyed.select("row_key").join(kept, "row_key", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that give away no benchmark item; of repeated rows, all stay or none."""
    keyed = _numbered(docs)
    leaks = find_benchmark_leaks(keyed.select(F.col("row_key").alias("doc_id"), "row.text"), read_table(spark, data_dir, "benchmark"))
    return _without(keyed, leaks.select(F.col("doc_id").alias("row_key")).distinct())


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret in them replaced by its kind; null texts stay null."""
    return redact_secrets(docs, scan_versions(docs, new_run_folder(spark, "secret-ledger")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences; an empty document has its end token only."""
    return pack_texts(docs, word_tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to shared storage and read by the next."""
    folder = new_run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
