"""A keyed table on Parquet updated by micro-batches.

The table is split into parts, such as days or ranges of ids. Each merge rewrites only the parts that the batch touches, in
a version folder ``v=<batch id>`` of their own; readers take each part from the newest version that committed (Spark's
``_SUCCESS`` marker). A replayed batch finds its folder committed and changes nothing, and a batch that failed
half-way is simply rewritten. A path is never overwritten while it is read. This assumes a single writer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def latest_wins(keys: Sequence[str], version: str) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge rule: per key the row with the greatest ``version`` wins (batch rows win ties)."""
    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch.withColumn("_b", F.lit(1))
        if current is not None:
            rows = current.withColumn("_b", F.lit(0)).unionByName(rows)
        cols = [c for c in batch.columns if c not in keys]
        return (rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(version, "_b")).alias("_w"))
                .select(*keys, "_w.*"))
    return merge


def replaced(keys: Sequence[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge rule: all rows of the batch's keys take the place of all earlier rows of these keys."""
    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        if current is None:
            return batch
        return current.join(batch.select(*keys).distinct(), list(keys), "left_anti").unionByName(batch)
    return merge


class KeyedStore:
    """Parquet table merged batch by batch with ``merge(current, batch)``.

    ``part`` names the part of a row, from its key columns alone; without it the table is one part. ``merge`` must
    keep a row in each part that it gets. What a merge replaces is deleted once the next one has
    committed, if this object wrote it; so the tables that ``current`` gave last and before that stay readable.
    """

    def __init__(self, spark: SparkSession, path: str,
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame], part: Column | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.merge = merge
        self.part = F.coalesce((F.lit(0) if part is None else part).cast("string"), F.lit("none"))
        self._written: list[int] = []

    def _versions(self) -> list[int]:
        if not _exists(self.spark, self.path):
            return []
        fs, p = _fs(self.spark, self.path)
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def _parts(self, versions: Sequence[int]) -> dict[str, int]:
        """The newest of these versions that holds each part."""
        newest = {}
        for version in sorted(versions):
            fs, p = _fs(self.spark, f"{self.path}/v={version}")
            newest |= {st.getPath().getName()[len("_part="):]: version for st in fs.listStatus(p) if st.getPath().getName().startswith("_part=")}
        return newest

    def _read(self, parts: dict[str, int]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/v={version}/_part={part}" for part, version in parts.items()])

    def current(self, parts: Iterable[object] | None = None, before: int | None = None) -> DataFrame | None:
        """The table, or only the given parts of it, as merged last or before a batch id; None where nothing was merged yet."""
        versions = [v for v in self._versions() if before is None or v < before]
        found = self._parts(versions)
        if parts is not None:
            found = {part: found[part] for part in map(str, parts) if part in found}
        if found:
            return self._read(found)
        return self.spark.read.parquet(f"{self.path}/v={versions[-1]}").limit(0).drop("_part") if versions and parts is None else None

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        versions = self._versions()
        if batch_id in versions:
            return
        known = self._parts([v for v in versions if v < batch_id])
        batch = batch.persist()
        touched = [row[0] for row in batch.select(self.part).distinct().collect()]
        here = {part: known[part] for part in touched if part in known}
        merged = self.merge(self._read(here) if here else None, batch)
        target = f"{self.path}/v={batch_id}"
        if touched:
            merged.withColumn("_part", self.part).hint("rebalance", "_part").write.mode("overwrite").partitionBy("_part").parquet(target)
        else:
            merged.write.mode("overwrite").parquet(target)  # no rows, but the columns
        batch.unpersist()
        self._forget(known, touched, batch_id)

    def _forget(self, known: dict[str, int], touched: Sequence[str], batch_id: int) -> None:
        """Delete the parts written here that neither the table nor the one before it reads any more."""
        for version in self._written:
            fs, p = _fs(self.spark, f"{self.path}/v={version}")
            for st in fs.listStatus(p):
                part = st.getPath().getName()[len("_part="):]
                if st.isDirectory() and known.get(part, version) != version:
                    fs.delete(st.getPath(), True)
        self._written.append(batch_id)


def run_to_end(writer) -> None:
    """Start a ``DataStreamWriter`` with an available-now trigger and wait until it has read all input."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def replay_as_files(df: DataFrame, out_dir: str, files: int, order: Sequence[str]) -> str:
    """Lay a table out as ``files`` Parquet files in ``order`` ranges, to feed a file stream one
    file per micro-batch (a replay of history through the streaming path)."""
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.mode("overwrite").parquet(out_dir)
    return out_dir


def add_measures(keys: Sequence[str], measures: Sequence[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge rule: a batch's measures are added to the stored totals of the same key. Combined
    with the store's skip of committed batch ids, a replayed batch is not added twice."""
    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch if current is None else current.unionByName(batch)
        return rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    return merge


def write_partition(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (a rerun of a day replaces that day)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_topics(df: DataFrame, path: str, topic_col: str = "topic", value_col: str = "value") -> None:
    """Publish messages as text lines under one folder per topic (the file stand-in for a
    message bus; with a Kafka package installed the same columns feed ``format("kafka")``)."""
    df.select(topic_col, value_col).write.mode("append").partitionBy(topic_col).text(path)
