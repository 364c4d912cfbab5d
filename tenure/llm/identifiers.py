"""Finds personal identifiers: by form, and by the words they stand between.

E-mail addresses, IP addresses, card and phone numbers have forms that can be
matched and checked. They are the seeds of a search for others, together with long
strings that mix letters and digits, as keys and tokens do: the words left
and right of a seed are patterns, and what else stands next to such a word is an
instance. Patterns and instances score each other in turns. An identifier
without a known form counts as found if the pattern on one side scores high and
the other side does not speak against it: it is empty, rare, or has seeds beside
it about as often as any word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tenure.llm.tables import kept, read_table

# The form of each kind, in the order that breaks ties. Quantifiers are
# possessive and matches begin where a run does, so that long runs stay linear.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Anything with a digit or an @ in it.
CANDIDATE = r"(?:\G|(?<![\p{L}\p{N}._%+@-]))[\p{L}._%+-]*+[\p{N}@][\p{L}\p{N}._%+@-]*+"

# What looks like a key or token. That alone is no finding, only the words beside it can make it one.
SECRET = r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_+-]{20,}$"

TURNS = 3
LEAST_SCORE = 0.8
LEAST_INSTANCES = 5
# A word speaks against an identifier if it scores below this part of the average.
NEUTRAL_PART = 0.5
CONTEXT_CHARS = 60


def located(texts: DataFrame, form: str) -> DataFrame:
    """Leftmost non-overlapping matches: doc, begin, end (characters), value, and the text around.

    The pieces between matches and the matches themselves alternate, so running
    sums of their lengths give the positions. ``row`` tells repeated rows apart.
    """
    pieces, values = F.split("text", form, -1), F.regexp_extract_all("text", F.lit(form), F.lit(0))
    cut = texts.where(F.col("text").rlike(form)).select("row", "doc", pieces.alias("pieces"), values.alias("values"))
    each = cut.select(
        "row", "doc", F.posexplode(F.arrays_zip("values", "pieces", F.slice("pieces", 2, F.size("values")).alias("next")))
    )
    each = each.select("row", "doc", "pos", "col.*").where("values IS NOT NULL")
    so_far = Window.partitionBy("row").orderBy("pos")
    end = F.sum(F.length("pieces") + F.length("values")).over(so_far)
    return each.select(
        "doc",
        (end - F.length("values")).alias("begin"),
        end.alias("end"),
        F.col("values").alias("value"),
        F.right("pieces", F.lit(CONTEXT_CHARS)).alias("before"),
        F.left("next", F.lit(CONTEXT_CHARS)).alias("after"),
    ).distinct()


def valid(kind: str, value: Column) -> Column:
    """The checks beyond the form."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def found_by_form(texts: DataFrame) -> DataFrame:
    """(doc, begin, end, rank, kind) of all valid matches."""
    parts = None
    for rank, (kind, form) in enumerate(FORMS.items()):
        part = located(texts, form).where(valid(kind, F.col("value")))
        part = part.select("doc", "begin", "end", F.lit(rank).alias("rank"), F.lit(kind).alias("kind"))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def found_by_context(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """(doc, begin, end, rank, kind) of identifiers between words that seeds stand between."""
    spots = located(texts, CANDIDATE)
    touch = (spots["doc"] == seeds["doc"]) & (spots["begin"] < seeds["end"]) & (seeds["begin"] < spots["end"])
    known = spots.join(seeds, touch, "left_semi").select("doc", "begin").withColumn("seed", F.lit(1.0))
    secret = F.col("value").rlike(SECRET).cast("double")
    spots = kept(
        spots.join(known, ["doc", "begin"], "left").select(
            "doc",
            "begin",
            "end",
            "value",
            F.col("seed").isNotNull().alias("has_form"),
            F.coalesce("seed", secret).alias("seed"),
            F.lower(F.regexp_extract("before", r"(\p{L}+)[^\p{L}\p{N}]*$", 1)).alias("left"),
            F.lower(F.regexp_extract("after", r"^[^\p{L}\p{N}]*(\p{L}+)", 1)).alias("right"),
        ),
        "identifiers",
    )
    sides = F.explode(F.array(F.concat(F.lit("< "), "left"), F.concat(F.lit("> "), "right"))).alias("pattern")
    # A value that stands in many copies of a text is one instance of a pattern.
    edges = kept(spots.select("value", "seed", sides).groupBy("value", "pattern").agg(F.max("seed").alias("seed")), "identifiers")
    instances = edges.groupBy("value").agg(F.max("seed").alias("score"))
    for turn in range(TURNS):
        scored = edges.join(instances, "value").groupBy("pattern").agg(
            F.avg("score").alias("confidence"), F.count("*").alias("instances")
        )
        patterns = kept(scored.where(F.col("instances") >= LEAST_INSTANCES), "identifiers")
        if turn < TURNS - 1:
            instances = kept(
                edges.join(patterns, "pattern", "left")
                .groupBy("value")
                .agg(F.greatest(F.max("seed"), F.avg(F.coalesce("confidence", F.lit(0.0)))).alias("score")),
                "identifiers",
            )
    # Each side speaks for an identifier (1), against it (-1), or is neutral.
    average = edges.agg(F.avg("seed").alias("average"))
    judged = patterns.where("pattern NOT IN ('< ', '> ')").crossJoin(F.broadcast(average))
    against = F.col("confidence") < F.col("average") * NEUTRAL_PART
    judged = judged.select("pattern", F.when(F.col("confidence") >= LEAST_SCORE, 1).when(against, -1).alias("says"))
    judged = kept(judged.where("says IS NOT NULL"), "identifiers")
    left = judged.where("pattern LIKE '< %'").select(F.substring("pattern", 3, 1 << 30).alias("left"), F.col("says").alias("left_says"))
    right = judged.where("pattern LIKE '> %'").select(F.substring("pattern", 3, 1 << 30).alias("right"), F.col("says").alias("right_says"))
    new = spots.where("not has_form").join(left, "left", "left").join(right, "right", "left")
    new = new.where("coalesce(left_says, 0) + coalesce(right_says, 0) > 0")
    return new.select("doc", "begin", "end", F.lit(len(FORMS)).alias("rank"), F.lit("context").alias("kind"))


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found`` for each row of ``docs`` (doc_id, text).

    ``found`` lists (begin, rank, kind, end) in order of place, then kind;
    positions count characters and ``end`` is exclusive. Kinds are those of
    ``FORMS``, and ``context``. A null or empty text has an empty list, repeated
    rows have equal lists, other columns are ignored.
    """
    docs = docs.select("doc_id", "text").withColumn("doc", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text"))
    # No identifier lacks both digits and @: most texts need no further look.
    texts = docs.where(F.col("text").rlike(r"[\p{N}@]")).withColumn("row", F.monotonically_increasing_id())
    texts = kept(texts.select("row", "doc", "text"), "identifiers")
    seeds = kept(found_by_form(texts), "identifiers")
    spans = seeds.unionByName(found_by_context(texts, seeds))
    lists = spans.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("begin", "rank", "kind", "end"))).alias("found"))
    none = F.array().cast("array<struct<begin:bigint,rank:int,kind:string,end:bigint>>")
    return docs.select("doc_id", "doc").join(lists, "doc", "left").select("doc_id", F.coalesce("found", none).alias("found"))


def written(found: Column) -> Column:
    """kind:begin:end of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers in the table of documents, counted by kind and listed."""
    found = find_identifiers(read_table(spark, data_dir, "documents"))
    by_form = F.filter("found", lambda s: s["rank"] < len(FORMS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in FORMS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(written(by_form).cast("binary"), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
        F.size("found").cast("long").alias("n_spans"),
    )
