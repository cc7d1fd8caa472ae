"""Personal data in texts, and the words that give it away.

Mail addresses, IP addresses, payment cards and phone numbers are found by
pattern and check.  Each value found is a protected entity, and so is what it
shares with others, such as a mail domain.  A word elsewhere in the text may
reveal an entity even when the value is gone.  How much it tells is estimated
from the texts of the whole corpus that hold the word, the entity or both.
Words that leave too little doubt are findings too, at every place in a text
that holds the entity.

All of it is DataFrame functions, which count text in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.sources.tables import read_table
from reelrank.storage import materialise

KINDS = ("email", "ip", "card", "phone")
# A run of characters is only tried from its start (or the end of a match),
# and never given back, so that long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_UP_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# A word reveals an entity if it leaves at most so much doubt, and removes at least so much.
# Doubt is in bits: with one bit, every second guess is right.
MOST_DOUBT = 1.0
LEAST_GAIN = 2.0
# What the estimate counts besides the texts seen: one with the word, but without the entity.
UNSEEN = 1
LEAST_LETTERS = 3
TERM = "term"


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a payment card is right."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        twice = 2 * digit
        return total + F.when(place % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_UP_TO_255}(?:\.{_UP_TO_255}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _candidates(kind: str, text: Column) -> Column:
    """All matches of a kind: the length of the gap before each, its own, and the value if it is valid."""
    pattern = PATTERNS[kind]
    zipped = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("before")
    )

    def candidate(match: Column, n: Column) -> Column:
        value = match["value"]
        return F.struct(
            F.lit(KINDS.index(kind)).alias("rank"),
            n.alias("n"),
            F.length(match["before"]).alias("gap"),
            F.length(value).alias("length"),
            F.when(_valid(kind, value), value).alias("value"),
        )

    return F.transform(F.filter(zipped, lambda x: x["value"].isNotNull()), candidate)


def _lower(text: Column) -> Column:
    """The text in lower case; the one letter that would become two is replaced first, so places stay."""
    return F.lower(F.replace(text, F.lit("\u0130"), F.lit("I")))


def _words(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """``row, term, start, end`` of all words of ``texts`` outside entities; ``term`` is a hash of the word."""
    in_text = Window.partitionBy("row").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    words = (
        texts.select("row", F.posexplode(F.split(_lower(F.col("text")), r"[^\p{L}]")).alias("n", "word"))
        .withColumn("end", F.sum(F.length("word") + 1).over(in_text) - 1)
        .where(F.length("word") >= LEAST_LETTERS)
        .select("row", F.xxhash64("word").alias("term"), (F.col("end") - F.length("word")).alias("start"), "end")
    )
    spans = entities.select("row", F.lit(None).cast("long").alias("term"), "start", "end")
    # The end of entities that begin before a word or with it.
    covered = F.max(F.when(F.col("term").isNull(), F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    return words.unionByName(spans).withColumn("covered", covered).where("term is not null and (covered is null or covered <= start)").drop("covered")


def _protected(entities: DataFrame, texts: int) -> DataFrame:
    """``row, entity, with_entity``: what a text's values reveal, and the number of texts that hold it.

    Entities that are in the same texts are revealed by the same words, so
    they count as one.  A text with thousands of addresses has few.
    """
    digits = F.regexp_replace("value", "[^0-9]", "")
    shared = (
        F.when(F.col("rank") == KINDS.index("email"), F.lower(F.substring_index("value", "@", -1)))
        .when(F.col("rank") == KINDS.index("ip"), F.substring_index("value", ".", 2))
        .otherwise(F.left(digits, F.lit(6)))
    )
    both = F.array(F.xxhash64("rank", "value"), F.xxhash64(F.lit("shared"), "rank", shared))
    named = entities.select("row", F.explode(both).alias("name")).distinct()
    alike = (
        named.groupBy("name")
        .agg(F.count(F.lit(1)).alias("with_entity"), F.bit_xor(F.xxhash64("row")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), "row")).alias("b"))
        # No word can tell more about an entity than there is to know.
        .where(F.log2(texts / F.col("with_entity")) >= LEAST_GAIN)
        .select("name", F.xxhash64("with_entity", "a", "b").alias("entity"), "with_entity")
    )
    return named.join(alike, "name").select("row", "entity", "with_entity").distinct()


def _revealing(words: DataFrame, protected: DataFrame, texts: DataFrame, number: int) -> DataFrame:
    """``row, term``: the words of each text that reveal one of its entities."""
    held = words.select("row", "term").distinct()
    in_texts = texts.select(F.explode(F.array_distinct(F.split(_lower(F.col("text")), r"[^\p{L}]+"))).alias("word"))
    spread = in_texts.where(F.length("word") >= LEAST_LETTERS).groupBy(F.xxhash64("word").alias("term")).agg(F.count(F.lit(1)).alias("with_term"))

    def doubt(together: Column) -> Column:
        return -F.log2(together / (F.col("with_term") + UNSEEN))

    # A word is in no more texts with one entity than in texts with any.
    possible = held.groupBy("term").agg(F.count(F.lit(1)).alias("most")).join(spread, "term").where(doubt(F.col("most")) <= MOST_DOUBT)
    pairs = materialise(held.join(possible.drop("most"), "term").join(protected, "row"), "words-and-entities")
    revealed = (
        pairs.groupBy("term", "entity", "with_term", "with_entity")
        .agg(F.count(F.lit(1)).alias("together"))
        .withColumn("doubt", doubt(F.col("together")))
        .where((F.col("doubt") <= MOST_DOUBT) & (F.log2(number / F.col("with_entity")) - F.col("doubt") >= LEAST_GAIN))
    )
    return pairs.join(revealed, ["term", "entity"], "left_semi").select("row", "term").distinct()


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data and revealing words of every row.

    Returns one row per input row: ``doc_id`` and ``findings``, an array of
    ``start, rank, end, kind, open_from`` by start and then kind, in code
    points with the end exclusive; ``open_from`` is where the text that no
    earlier finding covers begins.  Null and empty texts have no findings,
    and texts without personal data have no revealing words.  Repeated rows
    count as texts of their own.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    candidates = F.concat(*[_candidates(kind, F.col("text")) for kind in KINDS])
    # Only texts with personal data are stored, as only their words are looked at again.
    holds_any = F.exists("candidates", lambda x: x["value"].isNotNull())
    rows = materialise(
        texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", candidates.alias("candidates")).withColumn(
            "text", F.when(holds_any, F.col("text"))
        ),
        "personal-data",
    )
    in_text = Window.partitionBy("row", "rank").orderBy("n")
    entities = (
        rows.select("row", F.inline("candidates"))
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_text))
        .where("value is not null")
        .select("row", "rank", "value", (F.col("end") - F.col("length")).alias("start"), "end")
    )
    entities = materialise(entities, "entities")
    number = rows.count()
    words = materialise(_words(rows.select("row", "text").where("text is not null"), entities), "words-beside-entities")
    revealing = _revealing(words, _protected(entities, number), texts, number)
    terms = words.join(revealing, ["row", "term"], "left_semi").select("row", F.lit(len(KINDS)).alias("rank"), "start", "end")
    spans = entities.select("row", "rank", "start", "end").unionByName(terms)
    covered = F.max("end").over(Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1))
    kind = F.element_at(F.array(*map(F.lit, [*KINDS, TERM])), F.col("rank") + 1)
    finding = F.struct("start", "rank", "end", kind.alias("kind"), F.coalesce(covered, F.lit(0)).alias("open_from"))
    findings = spans.select("row", finding.alias("finding")).groupBy("row").agg(F.sort_array(F.collect_list("finding")).alias("findings"))
    none = F.array().cast(findings.schema["findings"].dataType)
    return rows.select("row", "doc_id").join(findings, "row", "left").select("doc_id", F.coalesce("findings", none).alias("findings"))


def sanitise(text: Column, findings: Column) -> Column:
    """The text with personal data replaced by its kind in brackets and revealing words removed."""
    shown = F.filter(findings, lambda x: x["start"] >= x["open_from"])
    parts = F.transform(
        shown,
        lambda x: F.concat(
            F.substring(text, x["open_from"].cast("int") + 1, (x["start"] - x["open_from"]).cast("int")),
            F.when(x["kind"] == TERM, "").otherwise(F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]"))),
        ),
    )
    end = F.coalesce(F.array_max(F.transform(findings, lambda x: x["end"])), F.lit(0)).cast("int")
    return F.concat(F.array_join(parts, ""), F.substring(text, end + 1, F.length(text)))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and revealing words in all ``documents``."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    ranks = F.transform("findings", lambda x: x["rank"])
    counts = [F.size(F.filter(ranks, F.lit(rank).__eq__)).cast("long").alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    base = F.filter("findings", lambda x: x["rank"] < len(KINDS))
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans")
    )
