"""Fuzzy line deduplication: of lines that are nearly equal, one occurrence stays.

Lines are normalised, and the overlapping runs of characters in each (its grams)
are hashed. ``PROBES`` fixed points each pick the gram whose hash lies nearest,
and lines for which a point picks the same gram share a bucket. Two lines thus
meet at each point with about the share of grams that they have in common.
Longer lines use longer grams, which unrelated lines seldom share. In each
bucket all lines are compared with one leader first; only lines that this leaves
in different groups are compared with each other, so a bucket full of variants
of one line costs one comparison a line. Edit distance alone decides each link,
links connect lines into groups, and the first occurrence of each group stays.
Everything is a column expression, join or aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palettespark.llm.components import connected_components
from palettespark.llm.shared import stored

#: More points find pairs with fewer grams in common, for more work.
PROBES = 32
#: Characters in a gram, for lines over one length and up to another.
GRAMS = ((4, 0, 32), (8, 32, 128), (14, 128, 1 << 31))
#: Long lines are cut into pieces of so many characters, so that no array of grams grows with the line.
PIECE = 1 << 14


def lines_of(documents: DataFrame) -> DataFrame:
    """Every line with words: row (of its document), doc_id, line_no (from 0), words and line, a hash of them.

    Words are lower-cased, with one space between them; marks do not count.
    """
    words = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\p{N}\n]+", " ")
    lines = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.posexplode(F.split(words, "\n")).alias("line_no", "words"))
    return (lines.withColumn("words", F.trim("words")).where("words != ''")
            .withColumn("line", F.xxhash64("words", F.char_length("words"))))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line with its words, length, number of copies and first occurrence."""
    return (lines.groupBy("line").agg(F.min("words").alias("words"), F.count("*").alias("copies"), F.min(F.struct("doc_id", "line_no")).alias("first"))
            .withColumn("length", F.char_length("words")))


def line_buckets(texts: DataFrame, similarity: float) -> DataFrame:
    """The buckets of every distinct line: line, length and parts.

    A line little longer than a bound of ``GRAMS`` can be similar to one below
    it, so lines just below a bound have grams of both sizes.
    """
    def grams(size: int, over: int, most: int) -> DataFrame:
        padded = F.concat(F.lit("  "), "words", F.lit("  "))  # gives the ends of short lines grams of their own
        pieces = F.transform(F.sequence(F.lit(0), F.floor(F.col("length") / PIECE).cast("int")), lambda k: F.substring(padded, k * PIECE + 1, F.lit(PIECE + size - 1)))
        own = texts.where((F.col("length") > over * similarity) & (F.col("length") <= most)).select("line", "length", F.explode(pieces).alias("piece"))
        return own.select("line", "length", F.lit(size).alias("size"), F.explode(F.regexp_extract_all("piece", F.lit(f"(?=(.{{{size}}}))"), F.lit(1))).alias("gram"))

    hashed = reduce(DataFrame.union, [grams(*g) for g in GRAMS]).select("line", "length", "size", F.xxhash64("gram").alias("h"))
    picked = hashed.groupBy("line", "length", "size").agg(*[F.min(F.col("h").bitwiseXOR(F.xxhash64(F.lit(k)))).alias(f"p{k}") for k in range(PROBES)])
    return picked.select("line", "length", F.array(*[F.xxhash64(F.lit(k), "size", f"p{k}") for k in range(PROBES)]).alias("parts"))


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """Lines by bucket, for buckets of two lines or more: part, lines (their number), leader and line (line, length)."""
    keys = buckets.select(F.explode("parts").alias("part"), F.struct("line", "length").alias("line"))
    shared = stored(keys.groupBy("part").agg(F.count("*").alias("lines"), F.min("line").alias("leader")).where("lines > 1"), "buckets")
    return keys.join(shared, "part").select("part", "lines", "leader", "line")


def near(a: str, b: str, similarity: float) -> Column:
    """Whether two lines' lengths allow the similarity."""
    return F.least(f"{a}.length", f"{b}.length") >= F.greatest(f"{a}.length", f"{b}.length") * similarity - 1e-9


def confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of lines whose words are similar enough by edit distance."""
    pairs = stored(pairs.distinct(), "pairs")
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few pairs of long lines are much work
    both = (pairs.repartition(tasks, "a", "b").join(texts.select(F.col("line").alias("a"), F.col("words").alias("wa")), "a")
            .join(texts.select(F.col("line").alias("b"), F.col("words").alias("wb")), "b"))
    allowed = F.floor(F.greatest(F.char_length("wa"), F.char_length("wb")) * (1 - similarity) + 1e-9).cast("int")
    return both.withColumn("allowed", allowed).where("levenshtein(wa, wb, allowed) >= 0").select("a", "b")


def similar_lines(texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect the same lines as all pairs of similar lines that share a bucket would."""
    buckets = stored(shared_buckets(stored(line_buckets(texts, similarity), "parts")), "members")
    others = buckets.where("line.line != leader.line")
    led = stored(confirmed(others.where(near("leader", "line", similarity)).select(F.col("leader.line").alias("a"), F.col("line.line").alias("b")), texts, similarity), "led")
    groups = stored(connected_components(led), "groups")
    grouped = (others.where("lines > 2")
               .join(groups.select(F.col("node").alias("n1"), F.col("root").alias("r1")), F.col("line.line") == F.col("n1"), "left")
               .join(groups.select(F.col("node").alias("n2"), F.col("root").alias("r2")), F.col("leader.line") == F.col("n2"), "left")
               .select("part", "line", F.coalesce("r1", "line.line").alias("group"), F.coalesce("r2", "leader.line").alias("leading")))
    left, right = grouped.where("group != leading").alias("l"), grouped.alias("r")
    once = (F.col("r.group") == F.col("r.leading")) | (F.col("l.line.line") < F.col("r.line.line"))
    apart = left.join(right, (F.col("l.part") == F.col("r.part")) & (F.col("l.group") != F.col("r.group")) & once & near("l.line", "r.line", similarity))
    return groups.toDF("a", "b").union(confirmed(apart.select(F.col("l.line.line").alias("a"), F.col("r.line.line").alias("b")), texts, similarity))


def repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Lines to drop, as (doc_id, line_no): all but the first occurrence of each group of similar lines.

    Two lines are similar if at most 1 - ``similarity`` of the longer one's
    characters must change to make the other. The first occurrence has the
    smallest doc_id, then line number. Lines without words never repeat.
    Similar lines are found by the grams they share, so a pair can be missed if its
    changes are spread so evenly that few grams survive; see ``PROBES``.
    """
    lines = stored(lines_of(documents), "lines")
    texts = stored(distinct_lines(lines), "texts")
    groups = connected_components(similar_lines(texts, similarity))
    rooted = texts.drop("words").join(groups.withColumnRenamed("node", "line"), "line", "left").withColumn("root", F.coalesce("root", "line"))
    kept = rooted.groupBy("root").agg(F.min("first").alias("kept"), F.sum("copies").alias("copies")).where("copies > 1")
    repeated = stored(rooted.join(kept.drop("copies"), "root").select("line", "kept"), "repeated")
    return lines.select("doc_id", "line_no", "line").join(repeated, "line").where("struct(doc_id, line_no) != kept").select("doc_id", "line_no")


def drop_repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Remove repeated lines from ``text``; adds ``dropped``, the numbers of the lines removed.

    Documents all stay, also those whose every line repeats: their text becomes
    empty. Null texts stay null. Rows that repeat a doc_id lose the same lines.
    """
    dropped = stored(repeated_lines(documents, similarity).groupBy(F.col("doc_id").alias("__id")).agg(F.array_sort(F.collect_set("line_no")).alias("dropped")), "dropped")
    joined = documents.drop("dropped").join(dropped, F.col("doc_id") == F.col("__id"), "left").drop("__id")
    kept = F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("dropped", k))
    return (joined.withColumn("text", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>"))))
