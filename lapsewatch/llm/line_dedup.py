"""Incremental, reversible removal of lines that many documents share.

An index remembers, for every batch of documents added, the keys of their
lines, and for every line key exactly how many documents hold it, as a log
of additions and removals. Sharded cuckoo filters hold the keys shared by
enough documents to be dropped. They answer for most lines that nothing need
be looked up; only lines they report go on to the exact counts. Removing
documents subtracts their counts, takes keys that fall below the limit out of
the filters, and so brings back lines that were dropped on their account.

A line's key is a 128-bit hash of the line, stripped of ASCII white space at
both ends and with A-Z in lower case.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.cuckoo import CuckooFilter, build
from lapsewatch.llm.membership import possibly_in
from lapsewatch.llm.store import documents, new_folder, written
from lapsewatch.operators.store import path_exists

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
SHARDS = 64
# Filters are sent to every task up to this many bytes; past it lines are sent to the filters.
FILTER_BYTES = 64 << 20
GROUP_ROWS = 500_000
# Keys with more than this fraction (one in so many) of all lines are joined without a shuffle.
FREQUENT = 1_000
_BLANK = " \t\n\v\f\r"


def line_key(line: str, min_length: int = MIN_LENGTH) -> bytes | None:
    """The key of a line, or None for one too short to count."""
    line = line.strip(_BLANK)
    if len(line) < min_length:
        return None
    return hashlib.blake2b(line.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest()


def line_keys(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """The distinct line keys of a text."""

    @F.pandas_udf("array<binary>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([list({k for x in (t or "").split("\n") if (k := line_key(x, min_length))}) for t in texts], dtype=object)

    return keys(text)


def prune_lines(text: Column, dropped: Column, min_length: int = MIN_LENGTH) -> Column:
    """struct(text, n_lines, n_dropped): the text without its lines of the given keys.

    A null text counts as one empty line and stays null if nothing is dropped.
    """

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def prune(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, drops in batches:
            rows = []
            for old, keys in zip(texts, drops):
                lines = (old or "").split("\n")
                gone = set(keys) if keys is not None else set()
                kept = [x for x in lines if line_key(x, min_length) not in gone] if gone else lines
                rows.append((old if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
            yield pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return prune(text, dropped)


def _as_words(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def _shard() -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(SHARDS)).cast("int")


class LineIndex:
    """Line keys of all documents added so far, in a folder all executors share.

    Changes are numbered. Each attempt at one writes to folders of its own, and
    last of all a manifest that names them. What no manifest names is never read,
    so a job that dies leaves the earlier changes whole and nothing behind that counts.
    """

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS) -> None:
        self.spark, self.folder, self.min_documents = spark, folder, min_documents
        self.changes: list[dict[str, str]] = []
        while path_exists(spark, f"{folder}/changes/{len(self.changes) + 1}/_SUCCESS"):
            named = spark.read.schema("part string, path string").json(f"{folder}/changes/{len(self.changes) + 1}").collect()
            self.changes.append({r["part"]: r["path"] for r in named})

    def _commit(self, **paths: str) -> None:
        """Make a change count, by naming its folders."""
        named = self.spark.createDataFrame(list(paths.items()), "part string, path string")
        named.coalesce(1).write.mode("overwrite").json(f"{self.folder}/changes/{len(self.changes) + 1}")
        self.changes.append(paths)

    def _stored(self, df: DataFrame, part: str) -> tuple[str, DataFrame]:
        path = f"{self.folder}/{part}/{len(self.changes) + 1}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return path, self.spark.read.schema(df.schema).parquet(path)

    def _read(self, part: str) -> DataFrame | None:
        """A part's rows over all changes, with the change they came with."""
        tables = [self.spark.read.parquet(c[part]).withColumn("change", F.lit(n)) for n, c in enumerate(self.changes, 1) if part in c]
        return reduce(DataFrame.unionByName, tables) if tables else None

    def add(self, docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH) -> None:
        """Add documents. Rows with the same ``key`` are one document, and one added before counts once."""
        held = docs.select(F.col(key).alias("doc"), F.explode(line_keys(F.col(text), min_length)).alias("key"))
        live = self.live_lines()
        if live is not None:
            held = held.join(live, ["doc", "key"], "left_anti")
        path, lines = self._stored(held, "lines")
        self._count(lines, 1, lines=path)

    def remove(self, docs: DataFrame, key: str = "doc_id") -> None:
        """Take documents out again, whichever changes added them."""
        live = self.live_lines()
        if live is not None:
            path, gone = self._stored(docs.select(F.col(key).alias("doc")).distinct(), "removed")
            self._count(live.join(gone, "doc", "left_semi"), -1, removed=path)

    def _count(self, changed: DataFrame, sign: int, **paths: str) -> None:
        """Log the change in each key's document count, bring the filters up to date and commit."""
        before = self._read("counts")
        # Counting distinct documents by key and document first keeps a line found everywhere out of one task.
        counts, delta = self._stored(changed.distinct().groupBy("key").agg((F.count("*") * sign).alias("delta")), "counts")
        if before is None:
            totals = delta.select("key", F.lit(0).alias("old"), F.col("delta").alias("new"))
        else:
            old = before.join(delta, "key", "left_semi").groupBy("key").agg(F.sum("delta").alias("old"))
            totals = delta.join(old, "key", "left").select("key", F.coalesce("old", F.lit(0)).alias("old"), (F.coalesce("old", F.lit(0)) + F.col("delta")).alias("new"))
        limit = self.min_documents
        crossing = totals.where((F.col("old") >= limit) != (F.col("new") >= limit)).select(_shard().alias("shard"), "key", (F.col("new") >= limit).alias("enters"))
        now = delta if before is None else before.drop("change").unionByName(delta)
        filters, _ = self._stored(self._update_filters(crossing, self._shared(now)), "filters")
        self._commit(**paths, counts=counts, filters=filters)

    def _update_filters(self, crossing: DataFrame, shared: DataFrame) -> DataFrame:
        """All filters after the change: (shard, n_keys, filter)."""
        schema = "shard int, n_keys long, filter binary"
        if not self.changes:

            def make(rows: pd.DataFrame) -> pd.DataFrame:
                return pd.DataFrame({"shard": rows["shard"].iloc[:1], "n_keys": len(rows), "filter": [build(_as_words(rows["key"])).to_bytes()]})

            return crossing.groupBy("shard").applyInPandas(make, schema)
        old = self.spark.read.parquet(self.changes[-1]["filters"])
        shared = shared.select(_shard().alias("shard"), "key")

        def update(rows: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
            shard = (rows if len(rows) else stored)["shard"].iloc[0]
            held = CuckooFilter.from_bytes(stored["filter"].iloc[0]) if len(stored) else CuckooFilter.of_size(len(rows))
            enters, leaves = rows[rows["enters"]]["key"], rows[~rows["enters"]]["key"]
            if len(leaves):
                held.remove(_as_words(leaves))
            fits = not len(enters) or held.insert(_as_words(enters))
            n = (int(stored["n_keys"].iloc[0]) if len(stored) else 0) + len(enters) - len(leaves)
            return pd.DataFrame({"shard": [shard], "n_keys": [n], "filter": [held.to_bytes() if fits else None]})

        def rebuild(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"shard": rows["shard"].iloc[:1], "n_keys": len(rows), "filter": [build(_as_words(rows["key"])).to_bytes()]})

        new = written(crossing.groupBy("shard").cogroup(old.groupBy("shard")).applyInPandas(update, schema), "filters")
        full = new.where(F.col("filter").isNull()).select("shard")
        grown = shared.join(F.broadcast(full), "shard", "left_semi").groupBy("shard").applyInPandas(rebuild, schema)
        return new.where(F.col("filter").isNotNull()).unionByName(grown)

    def live_lines(self) -> DataFrame | None:
        """(doc, key) of documents that have not been removed since they were added."""
        lines, removed = self._read("lines"), self._read("removed")
        if lines is None or removed is None:
            return None if lines is None else lines.drop("change")
        gone = removed.groupBy("doc").agg(F.max("change").alias("gone"))
        return lines.join(gone, "doc", "left").where(F.col("gone").isNull() | (F.col("gone") < F.col("change"))).select("doc", "key")

    def _shared(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy("key").agg(F.sum("delta").alias("n_docs")).where(F.col("n_docs") >= self.min_documents)

    def shared_keys(self) -> DataFrame:
        """Keys that at least ``min_documents`` documents hold, from the exact counts."""
        return self._shared(self._read("counts"))

    def _reported(self, lines: DataFrame) -> DataFrame:
        """Lines whose key is in its shard's filter; now and then one that is not.

        Filters too large to be sent to every task stay where they are, and lines
        go to the filter of their shard, in groups of about ``GROUP_ROWS``.
        """
        filters = self.spark.read.parquet(self.changes[-1]["filters"])
        size = filters.agg(F.coalesce(F.sum(F.octet_length("filter")), F.lit(0))).first()[0]
        if size > FILTER_BYTES:
            parts = 1 + lines.count() // (SHARDS * GROUP_ROWS)
            dealt = lines.select("doc", "key", _shard().alias("shard"), F.pmod(F.xxhash64("doc"), F.lit(parts)).alias("part"))
            copies = filters.select("shard", "filter", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))

            def held_in_shard(rows: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
                if not len(rows) or not len(stored):
                    return rows[["doc", "key"]].iloc[:0]
                return rows.loc[CuckooFilter.from_bytes(stored["filter"].iloc[0]).contains(_as_words(rows["key"])), ["doc", "key"]]

            return dealt.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInPandas(held_in_shard, lines.schema)
        stored = self.spark.sparkContext.broadcast({r["shard"]: bytes(r["filter"]) for r in filters.collect()})

        @F.pandas_udf("boolean")
        def held(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            sets = {s: CuckooFilter.from_bytes(b) for s, b in stored.value.items()}
            for keys, shards in batches:
                words, found, at = _as_words(keys), np.zeros(len(keys), bool), shards.to_numpy()
                for shard in np.unique(at).tolist():
                    if shard in sets:
                        found[at == shard] = sets[shard].contains(words[at == shard])
                yield pd.Series(found)

        return lines.where(held("key", _shard()))

    def drops(self) -> DataFrame:
        """(doc, keys): the line keys each document loses.

        Every shared key stays in the largest document that holds it.
        """
        lines = written(self._reported(self.live_lines()), "reported-lines")
        last = lines.groupBy("key").agg(F.max("doc").alias("last"))
        shared = written(self.shared_keys().join(last, "key"), "shared-keys")
        # Fewer than FREQUENT keys can each hold so large a part of all lines, so they fit in every task.
        frequent = F.col("n_docs") * FREQUENT > lines.count()
        often = F.broadcast(shared.where(frequent))
        seldom = lines.join(often.select("key"), "key", "left_anti").join(shared.where(~frequent), "key")
        lost = lines.join(often, "key").unionByName(seldom).where(F.col("doc") != F.col("last"))
        return lost.groupBy("doc").agg(F.collect_set("key").alias("keys"))


def drop_shared_lines(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without lines that at least three documents share, except in the last of them.

    ``text`` is replaced and ``n_lines`` and ``n_dropped`` are added, replacing
    columns of those names. A null key never loses lines; repeated keys are one
    document and lose the same lines in each row. No rows in, none out.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, new_folder(spark, "line-index"))
    index.add(docs.where(F.col(key).isNotNull()), key)
    lost = written(index.drops().select(F.col("doc").alias("_doc"), F.col("keys").alias("_keys")), "lost-lines")
    marked = docs.drop("n_lines", "n_dropped").withColumn("_listed", possibly_in(F.col(key), lost.select("_doc")))
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long")
    whole = marked.where("NOT _listed").withColumns({"n_lines": n_lines, "n_dropped": F.lit(0).cast("long")}).drop("_listed")
    pruned = marked.where("_listed").join(lost, F.col(key) == F.col("_doc"), "left").withColumn("_new", prune_lines(F.col("text"), F.col("_keys")))
    pruned = pruned.withColumns({c: F.col(f"_new.{c}") for c in ("text", "n_lines", "n_dropped")}).drop("_doc", "_keys", "_new", "_listed")
    return whole.unionByName(pruned)


def dedup_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines before and dropped, and the digest of what is left, for every document."""
    left = drop_shared_lines(documents(spark, source_dir).select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(text.cast("binary"), 256).alias("kept_sha256"))
