"""Fixed virtual slots: records hash into slots, slots are mapped to shards.

The slot of a record depends only on its key and never changes. A small,
versioned map says which shard holds each slot. When shards are added or
fill unevenly, only the map is edited: slots that fit their shard's fair
share stay where they are and the surplus moves to the emptiest shards.

The map has one row per slot, a number fixed by the caller, so it is the
only thing that is ever broadcast or gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.llm.store import documents, new_folder, written

SLOTS = 4096
SHARDS = 16


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its separator; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def virtual_slot(*key: str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_sizes(rows: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(vslot, bytes, n) for every slot, empty ones included."""
    filled = rows.groupBy("vslot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    every = rows.sparkSession.range(slots).select(F.col("id").cast("int").alias("vslot"))
    return every.join(filled, "vslot", "left").fillna(0, ["bytes", "n"])


def edit_slot_map(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The next slot-to-shard map: (vslot, shard, version).

    Without ``previous`` this is version 1 and every slot is dealt, largest
    first, to the shard with the fewest bytes so far. With it, each shard
    keeps its slots up to an equal share of all bytes, and only the rest, or
    the slots of shards that no longer exist, are dealt again.
    """
    if previous is None:
        kept = sizes.select("vslot", "bytes", F.lit(None).cast("int").alias("shard"), F.lit(0).alias("version"))
    else:
        old = previous.select("vslot", F.when(F.col("shard") < shards, F.col("shard")).alias("shard"), "version")
        fill = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "vslot"))
        share = F.sum("bytes").over(Window.partitionBy("version")) / shards
        kept = sizes.join(old, "vslot").select(
            "vslot", "bytes", F.when((fill <= share) | (F.col("bytes") == 0), F.col("shard")).alias("shard"), "version"
        )
    # One row holds all slots: their number is fixed, whatever the corpus.
    item = F.struct((-F.col("bytes")).alias("minus"), "vslot")
    row = kept.agg(
        F.sort_array(F.collect_list(F.when(F.col("shard").isNull(), item))).alias("free"),
        F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("vslot", "shard"))).alias("fixed"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("shard") == s, F.col("bytes"))), F.lit(0)) for s in range(shards)]).alias("loads"),
        (F.coalesce(F.max("version"), F.lit(0)) + 1).alias("version"),
    )
    dealt = F.expr(
        """aggregate(free, struct(loads, cast(array() AS array<int>) AS picks), (a, x) -> struct(
             transform(a.loads, (v, i) -> v - if(i + 1 = array_position(a.loads, array_min(a.loads)), x.minus, 0L)) AS loads,
             a.picks || array(cast(array_position(a.loads, array_min(a.loads)) - 1 AS int)) AS picks)).picks"""
    )
    moved = F.zip_with("free", dealt, lambda x, s: F.struct(x["vslot"].alias("vslot"), s.alias("shard")))
    return row.select(F.explode(F.concat("fixed", moved)).alias("m"), "version").select("m.vslot", "m.shard", "version")


def save_slot_map(slot_map: DataFrame, path: str) -> None:
    """Append a version to the stored maps; earlier versions stay readable."""
    slot_map.coalesce(1).write.mode("append").partitionBy("version").parquet(path)


def load_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A stored version, by default the latest."""
    maps = spark.read.parquet(path)
    wanted = F.lit(version) if version is not None else F.lit(maps.agg(F.max("version")).first()[0])
    return maps.where(F.col("version") == wanted).select("vslot", "shard", "version")


def place_rows(rows: DataFrame, sizes: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Each row's shard and its place there, ``slot``, counted from 0 without gaps.

    A slot's rows are numbered within the slot and follow those of the
    shard's earlier slots, so no task sorts a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("vslot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(sizes, "vslot").select("vslot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("vslot").orderBy(*order))
    return (
        rows.withColumn("place", place)
        .join(F.broadcast(starts), "vslot")
        .withColumn("slot", F.col("start") + F.col("place") - 1)
        .drop("place", "start")
    )


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents to 16 shards of nearly equal bytes.

    A null text has no bytes and the checksum of an empty one. Repeated rows
    each take a place of their own; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(
        documents(spark, source_dir).select(
            "doc_id", text_size(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            virtual_slot("doc_id").alias("vslot"),
        ),
        "sized",
    )
    sizes = written(slot_sizes(rows), "slot-sizes")
    path = new_folder(spark, "slot-map")
    save_slot_map(edit_slot_map(sizes, SHARDS), path)
    placed = place_rows(rows, sizes, load_slot_map(spark, path), ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), F.col("vslot").alias("virtual_slot"),
    )
