"""Mix sources to target shares by pivotal dependent rounding.

A source that gives ``target`` of its ``source_size`` words would take every
document target / source_size times, which is rarely a whole number. Pairs of
documents therefore trade the fractions of their copies: words move from one to
the other, in a random direction that keeps every document's expectation, until
one of the two holds a whole number. Groups of documents settle in parallel,
each leaves one open document, and a reduction tree settles those in turn, so a
source ends within one document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palettespark.llm.shared import cut, unit_hash

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Share all words out over ``sources`` (source, source_size) by weight.

    Sources take the weights in turn, in the order of their names' code points,
    null last. No target exceeds ``most`` times its source; what is cut off is
    shared again by weight among the rest. There are few sources, so one small
    task orders them.
    """
    every = Window.partitionBy(F.lit(0))
    upwards = every.orderBy("full_at", "turn")
    ranked = (sources.withColumn("turn", F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("turn") - 1) % len(weights) + 1).cast("int")))
              .withColumn("most", F.col("source_size") * most).withColumn("full_at", F.col("most") / F.col("weight")))
    full_before = F.coalesce(F.sum("most").over(upwards.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(upwards.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) - full_before) / weight_left
    ranked = ranked.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "turn", "level"))).over(every)["level"]
    return ranked.withColumn("target", F.least("most", F.col("weight") * reached)).select("source", "source_size", "target", "documents")


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _trade(state: Column, unit: Column) -> Column:
    """Let the open document and the next one trade words until one of them is settled."""
    def settled(s: Column) -> Column:
        a, b, raised = state["open"], unit, s["raised"]
        first = F.when(raised, (1 - a["part"]) * a["size"] <= b["part"] * b["size"]).otherwise(a["part"] * a["size"] <= (1 - b["part"]) * b["size"])
        moved = F.when(raised, s["up"]).otherwise(-s["down"])
        whole = F.when(first, a["id"]).otherwise(b["id"])
        rest = F.when(first, F.struct(b["size"].alias("size"), b["id"].alias("id"), (b["part"] - moved / b["size"]).alias("part"))).otherwise(
            F.struct(a["size"].alias("size"), a["id"].alias("id"), (a["part"] + moved / a["size"]).alias("part")))
        return F.struct(F.when(first == raised, F.array_append(state["ones"], whole)).otherwise(state["ones"]).alias("ones"), rest.alias("open"))

    a, b = state["open"], unit
    up = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])
    down = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
    return _let(F.struct(up.alias("up"), down.alias("down")), lambda s: _let(
        F.struct(s["up"].alias("up"), s["down"].alias("down"),
                 (unit_hash(a["id"], b["id"], F.lit("trade")) * (s["up"] + s["down"]) < s["down"]).alias("raised")), settled))


def _settle(units: DataFrame, groups: Column) -> DataFrame:
    """One round: spread each source's open documents over ``groups`` groups and settle all but one in each."""
    gathered = (units.withColumn("group", F.pmod(F.xxhash64("unit.id", F.lit("group")), groups))
                .groupBy("source", "group").agg(F.reverse(F.array_sort(F.collect_list("unit"))).alias("units")))
    start = F.struct(F.slice(F.transform("units", lambda u: u["id"]), 1, 0).alias("ones"), F.col("units")[0].alias("open"))
    rest = F.slice("units", 2, F.greatest(F.size("units"), F.lit(1)))
    return gathered.withColumn("state", F.aggregate(rest, start, _trade))


def _round(units: DataFrame, most_documents: int, group: int) -> DataFrame:
    """Settle all ``units`` (source, documents, unit) and return (source, id, size, part, one)."""
    base = cut(_settle(units, F.ceil(F.col("documents") / group)).select("source", "units", "state"))
    rest, taken, left = base.select("source", F.col("state.open").alias("unit")), None, -(-most_documents // group)
    while left > 1:
        left = -(-left // group)
        level = cut(_settle(rest, F.lit(left)))
        ones = level.select(F.explode("state.ones").alias("winner"))
        taken = ones if taken is None else taken.union(ones)
        rest = level.select("source", F.col("state.open").alias("unit"))
    last = rest.where("unit.part >= 0.5").select(F.col("unit.id").alias("winner"))
    taken = (last if taken is None else taken.union(last)).distinct()
    settled = (base.join(taken, F.col("state.open.id") == F.col("winner"), "left")
               .select("source", F.explode("units").alias("u"), F.col("state.ones").alias("ones"), "winner"))
    one = F.array_contains("ones", F.col("u.id")) | F.coalesce(F.col("u.id") == F.col("winner"), F.lit(False))
    return settled.select("source", F.col("u.id").alias("id"), F.col("u.size").alias("size"), F.col("u.part").alias("part"), one.cast("long").alias("one"))


def row_mark(documents: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c) for c in documents.columns], F.char_length("text")).alias("mark")


def mix(documents: DataFrame, weights: tuple = (5, 2, 1), most: float = 3.0, group: int = 256) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns (doc_id, source, size, source_size, target, copies, mark, nth): sizes are words
    and ``copies`` is one of the two whole numbers around target / source_size.
    Documents longer than their source's mean settle first; what their last one
    is off the target is spread over the shorter ones, which settle after them,
    so a source misses its target by half a short document at most, as long as
    the short ones can make up for the long ones.

    One row per input row, also where ids are null or repeat: rows are told apart
    by all their columns, which ``mark`` hashes, and copies of a row by number
    (``nth``). Null and empty texts have size 0 and are taken as often as the
    source's whole part says; a table without words takes nothing. The outcome
    depends on the rows' contents only.
    """
    rows = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"), row_mark(documents))
    units = cut(rows.groupBy("source", "doc_id", "mark", "size").count().select(
        "source", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("nth"), "doc_id", "mark", "size")
        .select("source", F.struct("doc_id", "mark", "nth").alias("id"), "size"))
    sources = cut(source_targets(units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")), weights, most))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    facts = F.broadcast(sources.withColumnRenamed("source", "name").withColumn("whole", F.floor(times)).withColumn("part", times - F.floor(times)))
    of_source = F.col("source").eqNullSafe(F.col("name"))
    sized = units.join(facts, of_source)
    is_open, is_long = (F.col("part") > 0) & (F.col("size") > 0), F.col("size") * F.col("documents") > F.col("source_size")
    most_documents = sources.agg(F.max("documents")).first()[0] or 1

    def unit(part):
        return F.struct(F.col("size").cast("double").alias("size"), "id", part.alias("part")).alias("unit")

    long = cut(_round(sized.where(is_open & is_long).select("source", "documents", unit(F.col("part"))), most_documents, group))
    short = sized.where(is_open & ~is_long)
    off = (long.select("source", (F.col("size") * (F.col("one") - F.col("part"))).alias("over"), F.lit(0.0).alias("words"))
           .union(short.select("source", F.lit(0.0), F.col("size").cast("double")))
           .groupBy(F.col("source").alias("named")).agg((F.sum("over") / F.greatest(F.sum("words"), F.lit(1.0))).alias("shift")))
    shifted = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("part") - F.col("shift")))
    short = short.join(F.broadcast(off), F.col("source").eqNullSafe(F.col("named"))).select("source", "documents", unit(shifted))
    rounded = long.union(_round(short, most_documents, group)).select("source", "id", F.col("size").cast("long").alias("size"), "one")
    closed = sized.where(~is_open).select("source", "id", "size", F.lit(0).cast("long").alias("one"))
    return (rounded.union(closed).join(facts, of_source)
            .select("id.doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("one")).alias("copies"), "id.mark", "id.nth"))


def take(documents: DataFrame, weights: tuple = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The mixed corpus: each document as often as ``mix`` takes it, all columns as they are."""
    copies = cut(mix(documents, weights, most).groupBy(F.col("doc_id").alias("__id"), F.col("mark").alias("__of")).agg(
        F.sum("copies").alias("__copies"), F.count("*").alias("__rows")).where("__copies > 0"))
    marked = documents.withColumn("__mark", row_mark(documents))
    joined = marked.join(copies, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__mark") == F.col("__of")))
    if not copies.where("__rows > 1").isEmpty():
        # Equal rows stand for each other: one of them is taken as often as all together.
        joined = joined.where("__rows = 1").union(joined.where("__rows > 1").dropDuplicates(["__id", "__of"]))
    return joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).select(*documents.columns)
