"""Mix sources to target weights by iterative proportional fitting, then sample documents.

The tokens of all documents are summed in cells of source, language and topic. Raking scales the cells'
chances to stay until the expected tokens of each source, language and topic match their targets. No chance exceeds
1: a cell that would need more stays whole, and the others of its groups make up for it in the next pass.

How much stays in all follows from the targets: as much as they allow, but for groups too small to matter.
Groups that together hold at most ``SPARED`` of a dimension's target weight don't hold the others back; they stay
whole, and a warning names all groups that miss their target. So a few documents more or less change little. A caller
may ask for another part of all tokens.

By default the targets are the present shares, flattened: each share to the power of ``POWER``. That holds
back a source that crowds out the others and leaves a balanced table nearly as it is.

Topics are learned: a document's words are counted in ``SLOTS`` hashed slots, the mean of its language is
taken off, and k-means splits a bounded sample into ``TOPICS`` groups at most, the large ones first. All
documents are then assigned to them.

A null source, language or topic is a group of its own; documents without a word have no topic and always
stay. Whether a document stays depends on its id and the seed alone, so rows that repeat an id with the same
source, language and text stay or go together. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemrec.session import checkpoint_dir

DIMENSIONS = ("source", "lang", "topic")
#: Exponent of the default targets: 1 keeps the present shares, 0 makes all groups equal.
POWER = 0.8
#: Part of a dimension's target weight whose groups may miss their targets for the sake of the others.
SPARED = 0.01
#: Number of topics, slots that words are counted in, and documents that topics are learned from.
TOPICS, SLOTS, LEARN_FROM = 8, 64, 20_000


def with_topics(docs: DataFrame, count: int = TOPICS, learn_from: int = LEARN_FROM) -> DataFrame:
    """Each document's doc_id, source, lang, ``tokens`` (its words) and ``topic``, null without a word."""
    rows = docs.select("doc_id", "source", "lang", F.coalesce("text", F.lit("")).alias("text"))
    for step in (
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\x20\x09-\x0D]+", gaps=False),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=SLOTS),
        Normalizer(inputCol="counts", outputCol="slots"),
    ):
        rows = step.transform(rows)
    profile = vector_to_array("slots", "float32").alias("profile")
    rows = rows.select("doc_id", "source", "lang", F.size("words").cast("long").alias("tokens"), profile).checkpoint()
    some = rows.filter("tokens > 0")
    means = some.groupBy(F.col("lang").alias("__lang")).agg(vector_to_array(Summarizer.mean(array_to_vector("profile"))).alias("mean"))
    centred = some.join(means, F.col("lang").eqNullSafe(F.col("__lang"))).select(
        "doc_id", "source", "lang", "tokens", array_to_vector(F.zip_with("profile", "mean", lambda a, b: a - b)).alias("features"))
    share = min(1.0, learn_from / max(1, some.count()))
    drawn = centred.filter(F.pmod(F.xxhash64("doc_id", "tokens"), F.lit(1_000_000)) < int(share * 1_000_000)).checkpoint()
    none = F.lit(None).cast("string").alias("topic")
    if drawn.isEmpty():
        return rows.select("doc_id", "source", "lang", "tokens", none)
    found = BisectingKMeans(k=count, seed=1, maxIter=5, minDivisibleClusterSize=0.05).fit(drawn).transform(centred)
    named = found.select("doc_id", "source", "lang", "tokens", F.concat(F.lit("topic "), F.col("prediction") + 1).alias("topic"))
    return named.unionByName(rows.filter("tokens = 0").select("doc_id", "source", "lang", "tokens", none))


def default_targets(cells: DataFrame, dimension: str, power: float = POWER) -> DataFrame:
    """Target shares of one dimension: its groups' tokens to the power of ``power``, in proportion."""
    return cells.filter("tokens > 0").groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))


def group_targets(cells: DataFrame, name: str, wanted: DataFrame) -> DataFrame:
    """Groups of one dimension: ``group``, ``present`` tokens and ``share``, their part of the target weight."""
    present = cells.groupBy(F.col(name).alias("group")).agg(F.sum("tokens").alias("present"))
    table = wanted.select(F.col(name).alias("__group"), "target")
    joined = present.join(table, F.col("group").eqNullSafe(F.col("__group")), "left").drop("__group").fillna(0.0, ["target"])
    whole = joined.agg(F.sum("target").alias("whole"))
    return joined.crossJoin(F.broadcast(whole)).select("group", "present", F.coalesce(F.try_divide("target", "whole"), F.lit(0.0)).alias("share"))


def largest_sample(groups: DataFrame, spared: float = SPARED) -> float | None:
    """The most tokens at which groups with at most ``spared`` of the target weight miss their targets."""
    limit = F.percentile(F.log("limit"), F.lit(spared), F.ceil(F.col("share") * 1_000_000).cast("long"))
    held = groups.filter("share > 0 and present > 0").withColumn("limit", F.col("present") / F.col("share"))
    return held.agg(F.exp(limit)).first()[0]


def wanted_tokens(groups: DataFrame, size: float) -> DataFrame:
    """Add ``wanted`` to groups: ``size`` tokens in proportion to their shares, but for those that stay whole.

    Groups are filled by rising present tokens for each unit of share. What the full ones lack goes to the rest.
    """
    limit = F.when(F.col("share") > 0, F.col("present") / F.col("share"))
    rising = Window.orderBy(F.col("share") == 0, limit, "group")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    full, rest = F.coalesce(F.sum("present").over(before), F.lit(0)), 1 - F.coalesce(F.sum("share").over(before), F.lit(0.0))
    level = F.when((F.col("share") > 0) & (rest > 1e-12), (size - full) / rest)
    leveled = groups.withColumn("__level", level).withColumn("__limit", limit)
    common = leveled.agg(F.max(F.when(F.col("__level") <= F.col("__limit"), F.col("__level"))).alias("__common"))
    part = F.coalesce(F.col("__common") * F.col("share"), F.col("present"))
    return leveled.crossJoin(F.broadcast(common)).select(*groups.columns, F.least(part, F.col("present")).alias("wanted"))


def rake(cells: DataFrame, groups: dict[str, DataFrame], size: float, tolerance: float = 1e-3, rounds: int = 40) -> DataFrame:
    """Add ``chance`` to ``cells``, so that each group is expected to keep its ``wanted`` tokens, ``size`` in all.

    ``groups`` come from ``wanted_tokens``. Stops when no group is off by more than ``tolerance`` of ``size``, or when
    passes stop helping, as the targets contradict each other.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    fitted, full = cells.withColumn("pull", F.lit(size / total)), F.col("pull") >= 1
    for name, table in groups.items():
        wanted = table.select(F.col("group").alias("__group"), F.col("wanted").alias(f"__{name}"))
        fitted = fitted.join(wanted, F.col(name).eqNullSafe(F.col("__group"))).drop("__group")
    fitted, last = fitted.checkpoint(), float("inf")
    for _ in range(rounds):
        for name in groups:
            own, wanted = Window.partitionBy(name), F.col(f"__{name}")
            fitted = fitted.withColumn("__full", F.sum(F.when(full, F.col("tokens")).otherwise(0)).over(own)).withColumn(
                "__part", F.sum(F.when(full, 0.0).otherwise(F.col("tokens") * F.col("pull"))).over(own))
            room, now = wanted - F.col("__full"), F.col("__full") + F.col("__part")
            factor = F.when((room > 0) & (F.col("__part") > 0), room / F.col("__part")).when((room >= 0) | (now == 0), 1.0).otherwise(wanted / now)
            fitted = fitted.withColumn(f"__gap_{name}", F.abs(now - wanted)).withColumn("pull", F.col("pull") * factor)
        gaps = [f"__gap_{name}" for name in groups]
        fitted = fitted.drop("__full", "__part").checkpoint()
        worst = fitted.agg(F.max(F.greatest(*gaps, F.lit(0.0)))).first()[0]
        fitted = fitted.drop(*gaps)
        if worst is None or worst <= tolerance * size or worst > 0.9 * last:
            break
        last = worst
    return fitted.withColumn("chance", F.when(F.col("tokens") == 0, 1.0).otherwise(F.least(F.col("pull"), F.lit(1.0)))).select(*cells.columns, "chance")


def missed_targets(fitted: DataFrame, name: str, groups: DataFrame, size: float, slack: float = 0.02) -> list[str]:
    """The first hundred groups of a dimension whose expected tokens are off their target by more than ``slack`` of it."""
    kept = fitted.groupBy(F.col(name).alias("__group")).agg(F.sum(F.col("tokens") * F.col("chance")).alias("kept"))
    off = kept.join(groups, F.col("__group").eqNullSafe(F.col("group"))).filter(F.abs(F.col("kept") - F.col("share") * size) > slack * F.col("share") * size)
    return [f"{name} {r.group}" for r in off.orderBy(F.desc("share"), "group").limit(100).collect()]


def mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, keep: float | None = None, seed: int = 42) -> DataFrame:
    """The chance of every document to stay in the mixture, and whether it does.

    ``targets`` has tables (dimension, target) for the dimensions to balance; other dimensions are left free. One
    row per input row: doc_id, source, lang, topic, ``tokens``, ``chance`` and ``kept``. ``keep`` is the part
    of all tokens that is expected to stay; by default as much as the targets allow.
    """
    checkpoint_dir(docs.sparkSession)
    rows = with_topics(docs).checkpoint()
    cells = rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).checkpoint()
    targets = targets or {d: default_targets(cells, d) for d in DIMENSIONS}
    groups = {name: group_targets(cells, name, wanted).checkpoint() for name, wanted in targets.items()}
    whole = cells.agg(F.sum("tokens")).first()[0] or 0
    size = keep * whole if keep is not None else min([whole, *(s for g in groups.values() if (s := largest_sample(g)) is not None)])
    groups = {name: wanted_tokens(table, float(size)).checkpoint() for name, table in groups.items()}
    fitted = rake(cells, groups, float(size))
    missed = [group for name, table in groups.items() for group in missed_targets(fitted, name, table, size)]
    if missed:
        warnings.warn(f"these groups miss their target weights: {', '.join(missed)}")
    table = fitted.select(*[F.col(d).alias(f"__{d}") for d in DIMENSIONS], "chance")
    same = reduce(Column.__and__, [F.col(d).eqNullSafe(F.col(f"__{d}")) for d in DIMENSIONS])
    draw = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    joined = rows.join(table, same).drop(*[f"__{d}" for d in DIMENSIONS])
    joined = joined.withColumn("chance", F.when(F.col("tokens") == 0, 1.0).otherwise(F.col("chance")))
    return joined.select("doc_id", *DIMENSIONS, "tokens", "chance", (draw < F.col("chance")).alias("kept"))


def sample(docs: DataFrame, targets: dict[str, DataFrame] | None = None, keep: float | None = None, seed: int = 42) -> DataFrame:
    """The documents that stay in the mixture, with all their columns."""
    gone = mix(docs, targets, keep, seed).filter("not kept").select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("__gone"))
    return docs.join(gone, F.coalesce(docs["doc_id"].cast("string"), F.lit("")) == gone["__gone"], "left_anti")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calibrated chance of every document in the default mixture."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
