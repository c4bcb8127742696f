"""Personal data: four exact kinds, and more identifiers found from their contexts.

E-mail addresses, IP addresses, payment cards and phone numbers are matched by
regular expressions and checks. They also serve as seeds of a bootstrapped
extraction: the word before a seed is a lexical pattern, and patterns and
identifier-like strings form a graph. In each round a pattern scores the share
of its distinct strings that are known to be of one kind; strings that a
trusted pattern extracts become known in the next round. What trusted patterns
extract beyond the seeds is reported as well.

Spark has no function that returns the places of all matches. Splitting a text
at its matches gives the gaps between them, and a running sum over gaps and
matches gives the places. The expressions use possessive runs and look-behind
so that very long texts take linear time and no recursion.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradescope.llm.columns import parked, whole_text

KINDS = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": (
        rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++\.[A-Za-z0-9-](?:[A-Za-z0-9.-](?<!\.\.))*(?<!\.)",
        "@",
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "."),
    "card": (r"[0-9](?:[0-9\x20-](?<![\x20-][\x20-]))+(?<=[0-9])", ""),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
    # Strings that may be identifiers without passing the tests above.
    "address": (r"(?:(?<![^\s@])|\G)[^\s@]++@[^\s@]++", "@"),
    "number": (r"[0-9](?:[0-9\x20.-](?<![\x20.-][\x20.-]))+(?<=[0-9])", ""),
}
FAMILY = {"email": "address", "ip": "number", "card": "number", "phone": "number"}
LAST_WORD = r"(?<!\S)(\S++)\s*+$"  # starts at words only and never goes back, so its time grows with the text
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _matches(text: Column, kind: str) -> Column:
    """Each match with the length of the gap before it and the last word of that gap."""
    pattern, sign = PATTERNS[kind]
    cut = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern).alias("gap")
    )
    parts = F.transform(
        cut,
        lambda x: F.struct(
            F.lit(kind).alias("kind"),
            x["found"].alias("found"),
            F.length(x["gap"]).alias("skipped"),
            F.lower(F.regexp_extract(x["gap"], LAST_WORD, 1)).alias("word"),
        ),
    )
    likely = text.rlike("[0-9]") if kind not in ("email", "address") else F.lit(True)
    return F.when(likely & F.contains(text, F.lit(sign)), parts)


def _valid(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == "ip", found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(kind == "card", n.between(12, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", n.between(9, 15))
        .when(kind == "number", n.between(7, 19))
        .otherwise(True)
    )


def find_identifiers(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """One row for each valid match: the other columns, kind, found, begin, finish and the word before.

    `begin` and `finish` count code points, the end is exclusive. `rows` must
    have a column `_row` that tells rows apart. Each row of the input gives at
    least one row; its kind is null where nothing valid was found.
    """
    others = [c for c in rows.columns if c != text_col]
    text = whole_text(text_col)
    lists = [F.coalesce(_matches(text, k), F.array()) for k in PATTERNS]
    exploded = rows.select(*others, F.posexplode_outer(F.concat(*lists)).alias("_pos", "_m")).select(
        *others, "_pos", "_m.*"
    )
    so_far = Window.partitionBy("_row", "kind").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    size = F.coalesce(F.length("found"), F.lit(0))
    placed = exploded.withColumn("finish", F.sum(F.col("skipped") + size).over(so_far)).withColumn(
        "begin", F.col("finish") - size
    )
    kept = F.col("found").isNotNull() & _valid(F.col("kind"), F.col("found"))
    return placed.where(kept | (F.coalesce("_pos", F.lit(0)) == 0)).select(
        *others,
        F.when(kept, F.col("kind")).alias("kind"),
        F.when(kept, F.col("found")).alias("found"),
        F.when(kept, F.col("begin")).alias("begin"),
        F.when(kept, F.col("finish")).alias("finish"),
        F.when(kept, F.col("word")).alias("word"),
    )


def trusted_contexts(marks: DataFrame, confidence: float = 0.9, support: int = 10) -> DataFrame:
    """Patterns (word before, family of strings) with the kind that nearly all their strings have.

    A pattern is trusted when at least `support` distinct strings of one kind
    follow it and they make up at least `confidence` of all that follow it.
    Strings after trusted patterns take their kind, which may make more patterns
    trusted; this goes on until the patterns are ones that were there before.
    """
    family = F.when(F.col("kind").isin("email", "address"), "address").otherwise("number")
    seed = F.when(F.col("kind").isin(*KINDS), F.col("kind"))
    edges = parked(
        marks.where("word <> ''")
        .groupBy("word", family.alias("family"), F.lower("found").alias("string"))
        .agg(F.min(seed).alias("seed"))
    )
    learned, seen = None, set()
    while True:
        known = edges.withColumn("is", F.col("seed"))
        if learned is not None:
            known = edges.join(learned, ["family", "string"], "left").withColumn("is", F.coalesce("seed", "learned"))
        scores = known.groupBy("word", "family", "is").agg(F.count(F.lit(1)).alias("n"))
        known_n = F.when(F.col("is").isNotNull(), F.col("n"))
        total = scores.groupBy("word", "family").agg(
            F.sum("n").alias("total"), F.max(F.struct(known_n.alias("n"), "is")).alias("top")
        )
        patterns = parked(
            total.where((F.col("top.n") >= support) & (F.col("top.n") >= confidence * F.col("total"))).select(
                "word", "family", F.col("top.is").alias("learned")
            )
        )
        state = tuple(patterns.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("word", "family", "learned"))).first())
        if state in seen:
            return patterns
        seen.add(state)
        learned = parked(
            edges.where("seed is null")
            .join(patterns, ["word", "family"])
            .groupBy("family", "string")
            .agg(F.min("learned").alias("learned"))
        )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    marks = parked(find_identifiers(docs.select("doc_id", F.monotonically_increasing_id().alias("_row"), "text")))
    base = F.col("kind").isin(*KINDS)
    patterns = trusted_contexts(marks.where("kind is not null"))

    # Strings beyond the seeds count where they don't overlap one of them.
    ordered = Window.partitionBy("_row").orderBy("begin")
    ended = F.max(F.when(base, F.col("finish"))).over(ordered.rangeBetween(Window.unboundedPreceding, 0))
    begins = F.min(F.when(base, F.col("begin"))).over(ordered.rangeBetween(0, Window.unboundedFollowing))
    clear = (F.coalesce(ended, F.lit(-1)) <= F.col("begin")) & (
        begins.isNull() | (begins >= F.col("finish"))
    )
    family = F.when(F.col("kind").isin("email", "address"), "address").otherwise("number")
    spans = (
        marks.withColumns({"clear": clear, "family": family})
        .join(patterns, ["word", "family"], "left")
        .select(
            "doc_id",
            "_row",
            base.alias("base"),
            F.when(base, F.col("kind")).when(F.col("clear"), F.col("learned")).alias("kind"),
            "begin",
            "finish",
        )
    )
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    shown = F.concat_ws(":", "kind", "begin", "finish")
    span = F.struct("begin", place.alias("place"), "finish", shown.alias("shown"))

    def listed(which: Column) -> Column:
        found = F.array_distinct(F.array_sort(F.collect_list(F.when(which & F.col("kind").isNotNull(), span))))
        return F.array_join(F.transform(found, lambda x: x["shown"]), ",")

    counts = [F.count(F.when(F.col("base") & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in KINDS]
    return spans.groupBy("_row", "doc_id").agg(
        *counts,
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(F.lit(True)).alias("spans"),
    ).drop("_row")
