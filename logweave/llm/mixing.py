"""Mix document sources to target weights by systematic sampling, with DataFrame functions only.

Every source gets a target number of words. Its documents stand in one order, each with the same
expected number of copies (target words / source words). The running sum of expected copies, plus
one random offset per source, crosses whole numbers; a document is emitted once per crossing.
Documents stand by size band (2% wide), then by a hash of the id, so that the words taken stay close to the target.

The running sum never puts a source into one task: documents are ranked inside blocks of
(source, size band, salt), and only the blocks' counts are summed along a source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BANDS_PER_OCTAVE = 32
#: Blocks of one source and size band, by a hash of the id.
SALTS = 256
KEY = ["no_source", "source"]


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1),
                   most: float = 2.0) -> DataFrame:
    """One row per source: its words and target words.

    ``sizes`` has no_source, source and size. Sources, by code point with null last, take the
    weights in turn. All targets together are ``share`` times all words; a target stops at
    ``most`` times its source's words, and what is over goes to the other sources by weight.
    The table has one row per source, so the windows over it are small.
    """
    by_source = sizes.groupBy(*KEY).agg(F.sum("size").alias("source_size"))
    ranked = by_source.withColumn("turn", F.row_number().over(Window.orderBy(*KEY)) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    level = (ranked.withColumn("weight", weight)
             .withColumn("cap", most * F.col("source_size"))
             .withColumn("full_at", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    up_to_here = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, 0)
    filled = (level.withColumn("wanted", F.lit(share) * F.sum("source_size").over(everything))
              .withColumn("capped_words", F.sum("cap").over(up_to_here))
              .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(up_to_here))
              .withColumn("is_full", F.col("capped_words") + F.col("full_at") * F.col("open_weight") <= F.col("wanted")))
    rest = F.col("wanted") - F.sum(F.when(F.col("is_full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weights = F.sum(F.when(F.col("is_full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("is_full"), F.col("cap")).otherwise(F.least(F.col("cap"), rest / open_weights * F.col("weight")))
    return filled.withColumn("target", target).select(*KEY, "source_size", "target")


def mix_sources(documents: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1), most: float = 2.0,
                seed: int = 20) -> DataFrame:
    """How often each document enters the mix: doc_id, size, source_size, target, copies, taken.

    size counts the words of the text (null: 0), taken is copies * size. No document is taken more
    than ``most`` times, rounded up. The same rows give the same result in every run. Repeated rows
    are documents of their own; an empty table gives no rows; other columns are ignored.
    """
    sizes = materialize(documents.select(
        "doc_id", F.col("source").isNull().alias("no_source"), F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    targets = materialize(source_targets(sizes, share, weights, most), "mix-targets")
    placed = (sizes.join(targets, KEY)
              .withColumn("band", F.floor(F.log2(F.col("size") + 1) * BANDS_PER_OCTAVE).cast("int"))
              .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))))
    block = [*KEY, "band", "salt"]
    before = Window.partitionBy(*KEY).orderBy("band", "salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(*block).count()
               .select(*block, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    rank = F.col("before") + F.row_number().over(Window.partitionBy(*block, "before").orderBy("size", "doc_id"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.pmod(F.xxhash64("source", "no_source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(F.col("rate") * F.col("rank") + start) - F.floor(F.col("rate") * (F.col("rank") - 1) + start)
    return (placed.join(offsets, block)
            .withColumn("rank", rank).withColumn("rate", rate).withColumn("copies", copies.cast("long"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` takes it, with all its columns. Rows of one doc_id enter alike, as often as the one taken most."""
    copies = (mix_sources(documents, **options).groupBy("doc_id").agg(F.max("copies").alias("copies"))
              .where("copies > 0").select(F.col("doc_id").alias("mixed_id"), F.col("copies").cast("int").alias("mixed_copies")))
    drawn = documents.join(copies, documents["doc_id"].eqNullSafe(copies["mixed_id"]))
    return drawn.select(*[documents[c] for c in documents.columns],
                        F.explode(F.sequence(F.lit(1), copies["mixed_copies"])).alias("mix_copy"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to 150% of their words, sources weighing 5, 2 and 1 in turn."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).drop("copies")
