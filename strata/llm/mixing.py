"""Mixing document sources to target weights by Pareto order sampling.

Each source gets a share of the words in proportion to its weight. How often a
document is expected in the mix grows with its length, since long texts hold
more connected prose: each doubling of the size adds the same amount. The whole
part of that number is taken for certain. The fraction is the document's chance
of one more copy, drawn in a sample of fixed size: every document gets random
odds, fixed by its id, divided by its odds of inclusion, and those with the
smallest ratios are taken until their words fill the rest of the target.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import materialise, read_table

MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
# Ranges of the sampling order in which a source's words are added up. The one
# that holds the cut is divided once more into as many.
RANGES = 4096
# Documents from the cut on that are tried, in order, to fill what is left of a target.
TRIED = 1000


def source_targets(sizes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets share out the sum of all sizes by weight, but none is above
    ``most_repeats`` times its source's size; what is cut off there is shared
    out again among the others. Only sums reach the Spark driver.
    """
    limit = most_repeats * F.col("source_size")
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        capped = limit <= F.lit(level) * F.col("weight")
        fixed, weight = sizes.agg(F.sum(F.when(capped, limit)), F.sum(F.when(~capped, F.col("weight")))).first()
        raised = (total - (fixed or 0)) / weight if weight else level
        if raised <= level:
            break
        level = raised
    return sizes.withColumn("target", F.least(limit.cast("double"), F.lit(level) * F.col("weight")))


def _order(whole_and_part):
    """Random odds over odds of inclusion, mapped to 0..1; equal on every run."""
    random = (F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    ratio = random / (1 - random) * (1 - whole_and_part) / F.greatest(whole_and_part, F.lit(1e-12))
    return ratio / (1 + ratio)


def _sized(documents: DataFrame) -> DataFrame:
    """Add ``_size``, the number of words, and ``_class``, how often the size can be halved."""
    sized = documents.withColumn("_size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    return sized.withColumn("_class", F.length(F.bin("_size")))


def expected_copies(classes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``_expected``, the copies of each document, to rows of ``source``, ``_class``, ``_words`` and ``target``.

    Copies are in proportion to the class, at most ``most_repeats``, and their
    words add up to the source's target.
    """
    from_longest = Window.partitionBy("source").orderBy(F.desc("_class"))
    longer = F.sum("_words").over(from_longest.rowsBetween(Window.unboundedPreceding, 0))
    shorter = F.sum(F.col("_words") * F.col("_class")).over(from_longest.rowsBetween(1, Window.unboundedFollowing))
    # The words taken if this class just reaches the limit, as do all longer ones.
    reached = most_repeats * (longer + F.coalesce(shorter, F.lit(0)) / F.col("_class"))
    rows = classes.withColumn("_held", reached <= F.col("target"))
    source = Window.partitionBy("source")
    held = F.coalesce(F.sum(F.when(F.col("_held"), most_repeats * F.col("_words"))).over(source), F.lit(0))
    others = F.sum(F.when(~F.col("_held"), F.col("_words") * F.col("_class"))).over(source)
    share = F.coalesce(F.try_divide(F.col("target") - held, others), F.lit(0.0)) * F.col("_class")
    most = F.lit(float(most_repeats))
    return rows.withColumn("_expected", F.when(F.col("_held"), most).otherwise(F.least(most, share))).drop("_held")


def _with_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each document with the row of its source and class and add its place in the sampling order."""
    plan = plan.withColumnsRenamed({"source": "_source", "_class": "_of_class"})
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_class") == F.col("_of_class")))
    return joined.drop("_source", "_of_class").withColumn("_order", _order(F.col("_part")))


def _cut(placed: DataFrame, cuts: DataFrame, ranges: int, within: int) -> DataFrame:
    """Narrow each source's cut to one of ``ranges`` ranges of the sampling order.

    ``cuts`` has one row per source (``_named``) with the words ``_wanted``,
    those ``_before`` the present range, and its number ``_range`` of ``within``.
    """
    inside = placed.join(cuts, F.col("source").eqNullSafe(F.col("_named")) & (F.floor(F.col("_order") * within) == F.col("_range")))
    sums = inside.groupBy("_named", "_wanted", "_before", F.floor(F.col("_order") * ranges).alias("_range")).agg(
        F.sum("_size").alias("_words"), F.count(F.lit(1)).alias("_documents")
    )
    earlier = Window.partitionBy("_named").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.col("_before") + F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    found = sums.where("_before <= _wanted").groupBy("_named").agg(F.max(F.struct("_range", "_before", "_wanted", "_documents")).alias("_cut"))
    return materialise(found.select("_named", "_cut.*"), "source-cuts")


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Take the documents that fit, in sampling order, and a last one if that comes nearer to the target."""
    rows = rows.sort_values("_order")
    left = float(rows["_wanted"].iloc[0] - rows["_before"].iloc[0])
    taken, passed = [], []
    for place, size in zip(rows["_order"], rows["_size"], strict=True):
        if size <= left:
            taken.append(place)
            left -= size
        else:
            passed.append((size, place))
    if passed and min(passed)[0] < 2 * left:
        taken.append(min(passed)[1])
    return pd.DataFrame({"_named": [rows["_named"].iloc[0]], "_last": [taken]})


def sampling_plan(sized: DataFrame, weights: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source and class of sizes: target, whole copies and where the sampling order is cut.

    Documents before ``_end`` get one more copy, and so do those whose place is in ``_last``.
    """
    classes = materialise(sized.groupBy("source", "_class").agg(F.sum("_size").alias("_words")), "size-classes")
    sizes = classes.groupBy("source").agg(F.sum("_words").alias("source_size"))
    named = weights.select(F.col("source").alias("_source"), "weight")
    sizes = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    targets = source_targets(materialise(sizes, "source-sizes"), most_repeats).withColumnRenamed("source", "_source")
    plan = classes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    plan = expected_copies(plan, most_repeats)
    plan = plan.withColumns({"_whole": F.floor("_expected"), "_part": F.col("_expected") - F.floor("_expected")})
    plan = materialise(plan.drop("_expected"), "source-plan")

    # Classes that take whole copies only have nothing to cut.
    placed = _with_plan(sized.select("doc_id", "source", "_size", "_class"), plan.where("_part > 0").select("source", "_class", "_part"))
    cuts = plan.groupBy(F.col("source").alias("_named")).agg(F.sum(F.col("_part") * F.col("_words")).alias("_wanted"))
    cuts = cuts.select("_named", "_wanted", F.lit(0).cast("long").alias("_before"), F.lit(0).cast("long").alias("_range"))
    wide = _cut(placed, cuts, RANGES, 1)
    cuts = _cut(placed, wide, RANGES**2, RANGES)
    start = F.col("_range") / RANGES**2
    # About four times as many documents as are tried lie this close behind the cut.
    near = wide.select(F.col("_named").alias("_of"), (4 * TRIED / (RANGES * F.col("_documents"))).alias("_reach"))
    tried = cuts.join(near, F.col("_named").eqNullSafe(F.col("_of"))).drop("_of", "_documents")
    rest = placed.join(tried, F.col("source").eqNullSafe(F.col("_named")) & F.col("_order").between(start, start + F.col("_reach")))
    # Rows that repeat an id stand at one place and are taken together.
    rest = rest.groupBy("_named", "_order", "_wanted", "_before").agg(F.sum("_size").alias("_size"))
    first = F.row_number().over(Window.partitionBy("_named").orderBy("_order"))
    rest = rest.withColumn("_rank", first).where(F.col("_rank") <= TRIED).drop("_rank")
    source_type = sized.schema["source"].dataType.simpleString()
    last = rest.groupBy("_named").applyInPandas(_fill, f"_named {source_type}, _last array<double>")
    last = last.withColumnRenamed("_named", "_of")
    ends = cuts.join(last, F.col("_named").eqNullSafe(F.col("_of")), "left").select("_named", start.alias("_end"), "_last")
    joined = plan.join(ends, F.col("source").eqNullSafe(F.col("_named")), "left").drop("_named", "_words")
    return materialise(joined.withColumn("_end", F.coalesce("_end", F.lit(0.0))), "mixing-plan")


def _copies():
    sampled = (F.col("_part") > 0) & ((F.col("_order") < F.col("_end")) | F.coalesce(F.array_contains("_last", F.col("_order")), F.lit(False)))
    return (F.col("_whole") + sampled.cast("long")).cast("int")


def mix(documents: DataFrame, weights: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The mix: each document as many times as it is taken, with its columns.

    ``weights`` has ``source`` and ``weight``; documents of other sources are
    left out. A null source is a source like any other. Documents without
    words count for nothing and are treated like the shortest ones. Rows that
    repeat an id and are about equally long are taken alike.
    """
    sized = _sized(documents)
    plan = sampling_plan(materialise(sized.select("doc_id", "source", "_size", "_class"), "sizes"), weights, most_repeats)
    taken = _with_plan(sized, plan.select("source", "_class", "_whole", "_part", "_end", "_last")).withColumn("_copies", _copies()).where("_copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*documents.columns)


def repeating_weights(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights given in turn to the sources in code point order, null last."""
    sources = documents.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)))


def mixed_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, source target and words taken of every document, sources weighing 5, 2 and 1 in turn."""
    sized = _sized(read_table(spark, source_dir, "documents")).select("doc_id", "source", "_size", "_class")
    sized = materialise(sized, "sizes")
    plan = sampling_plan(sized, repeating_weights(sized))
    return _with_plan(sized, plan).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", (_copies() * F.col("_size")).alias("taken")
    )
