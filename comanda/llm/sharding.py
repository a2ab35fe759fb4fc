"""Shards of near-equal size that keep equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first, go to
the shard with the least load so far. Only groups above a small share of all
bytes are scheduled one by one, and there can be no more of them than that share
allows. Smaller groups are first gathered into a fixed number of bundles, so the
schedule has a bounded length at any input size.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.llm.storage import stored

SHARDS = 24
#: Bundles of small groups, and the most groups scheduled on their own.
UNITS = 4_096
ROW_BYTES = 8


def schedule(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each unit: largest first, to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = loads[0]
        placed[unit] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard and place of every row.

    Returns doc_id, size (bytes of the text plus ``ROW_BYTES``), text_crc32,
    shard and slot (from 0 without gaps in each shard). Null and empty texts are
    equal and have 0 bytes. Rows that repeat are placed each on its own, in the
    same shard. A group larger than an even share has its shard to itself.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                              F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("group")), "shard-rows")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    large = (rows.groupBy("group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > total / UNITS)
             .orderBy("group").select("group").collect())
    known = spark.createDataFrame([(row.group, UNITS + number) for number, row in enumerate(large)], "group long, unit long")
    units = rows.join(F.broadcast(known), "group", "left").withColumn(
        "unit", F.coalesce("unit", F.pmod("group", F.lit(UNITS))))
    # A part is what one task numbers; large groups have several.
    counts = units.groupBy("unit").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    even = max(1, -(-sum(c.rows for c in counts) // UNITS))
    placed = schedule({c.unit: c.bytes for c in counts}, shards)
    table = spark.createDataFrame([(c.unit, placed[c.unit], -(-c.rows // even)) for c in counts], "unit long, shard int, parts long")
    parted = stored(units.join(F.broadcast(table), "unit").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.col("parts"))), "shard-parts")
    order = Window.partitionBy("shard").orderBy("unit", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parted.groupBy("shard", "unit", "part").agg(F.count("*").alias("rows"))
               .select("unit", "part", F.coalesce(F.sum("rows").over(order), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("unit", "part").orderBy("doc_id"))
    return (parted.withColumn("within", within).join(F.broadcast(offsets), ["unit", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    placed = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
