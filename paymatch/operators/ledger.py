"""The ledger: keyed rows stored as append-only Parquet batches.

Every load writes only the rows it touched to a new folder
``<root>/data/batch_seq=N``.  Spark's output committer writes ``_SUCCESS``
after a complete write; a batch without it is ignored by every reader, so a
failed load is invisible.  The current ledger is, per ``record_key``, the
stored row of greatest ``batch_seq`` among committed batches, ties going to
the greatest row by the 73 source values in ledger order (NULL lowest).

A small JSON manifest per batch (``<root>/batches/N.json``, written before the
data) records which feed and source file the batch loads, so a stopped run
can be resumed.

Beside its rows a batch may bring two more tables, which count from the moment
it is committed: ``<root>/files/batch_seq=N`` lists the files it loaded, and
``<root>/retired/batch_seq=N`` the record keys whose rows up to this batch are
no longer part of the ledger.  Its manifest may also withdraw an earlier batch,
whose files then count as not loaded.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymatch.feeds import LEDGER_COLUMNS, LEDGER_SCHEMA, SOURCE_COLUMNS
from paymatch.operators.transforms import conform_to_schema
from paymatch.plans.tables import free_shuffled_rows

BATCHES_SCHEMA = T.StructType([
    T.StructField("batch_seq", T.LongType(), False),
    T.StructField("feed", T.StringType(), True),
    T.StructField("source_path", T.StringType(), True),
    T.StructField("written_at", T.TimestampType(), True),
    T.StructField("committed", T.BooleanType(), False),
])

HISTORY_SCHEMA = T.StructType([T.StructField("batch_seq", T.LongType(), False)] + LEDGER_SCHEMA.fields)


def latest_per_key(history: DataFrame, version: str = "batch_seq") -> DataFrame:
    """One row per ``record_key``: the greatest ``version``, then the greatest
    row by the 73 source values in ledger order (NULL lowest, strings by code
    point), then the greatest ``ts``.  Identical rows collapse into one.

    A ``row_number() == 1`` filter over the key: Spark plans it with a
    partial ``WindowGroupLimit`` before the shuffle, so each task sends at
    most one row per key and a key with very many versions is reduced
    map-side instead of landing whole in one task.
    """
    order = Window.partitionBy("record_key").orderBy(
        F.col(version).desc(), *[F.col(c).desc_nulls_last() for c in SOURCE_COLUMNS], F.col("ts").desc())
    ranked = history.withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") == 1).select(version, *LEDGER_COLUMNS)


def committed_rows(history: DataFrame, batches: DataFrame) -> DataFrame:
    """History rows that belong to committed batches.

    The batch list goes to every task: spread by batch number, all rows of a large batch would
    be read by one task.
    """
    done = F.broadcast(batches.where(F.col("committed")).select("batch_seq"))
    return history.join(done, "batch_seq", "left_semi")


def current_view(history: DataFrame, batches: DataFrame, with_version: bool = False) -> DataFrame:
    """The current ledger: latest committed version of every record key."""
    latest = latest_per_key(committed_rows(history, batches))
    return latest if with_version else latest.select(*LEDGER_COLUMNS)


class LedgerReadError(RuntimeError):
    """A committed ledger batch could not be read."""


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


@dataclass
class Ledger:
    """A ledger: its stored rows, its batch list and where new batches go.

    ``history`` has ``batch_seq`` plus the 75 ledger columns for every stored
    row (of an export also those of uncommitted batches, which readers ignore,
    until a batch is added); ``batches`` has
    ``batch_seq, feed, source_path, written_at, committed``.
    """

    spark: SparkSession
    history: DataFrame
    batches: DataFrame
    root: str | None = None
    #: Rows and batch list that are not stored under ``root``.
    exported: tuple[DataFrame, DataFrame] | None = None
    #: Batches stored under ``root``, as rows of BATCHES_SCHEMA.
    listed: tuple[tuple, ...] = ()
    #: What manifests of these batches say besides: the tables they bring, the batch they withdraw.
    notes: dict[int, dict] = field(default_factory=dict)

    # ---- construction -------------------------------------------------
    @classmethod
    def empty(cls, spark: SparkSession, root: str | None = None) -> "Ledger":
        return cls._stored(spark, root, ())

    @classmethod
    def _stored(cls, spark: SparkSession, root: str | None, listed: tuple[tuple, ...],
                exported: tuple[DataFrame, DataFrame] | None = None, notes: dict[int, dict] | None = None) -> "Ledger":
        """A ledger that reads all its stored batches as one scan, however many there are."""
        batches = spark.createDataFrame(list(listed), BATCHES_SCHEMA)
        folders = [f"{root}/data/batch_seq={seq}" for seq, _, _, _, committed in listed if committed]
        if folders:
            try:
                history = (spark.read.schema(LEDGER_SCHEMA).option("basePath", f"{root}/data").parquet(*folders)
                           .select(F.col("batch_seq").cast("bigint"), *LEDGER_COLUMNS))
            except Exception as exc:
                raise LedgerReadError(f"cannot read ledger at {root}: {exc}") from exc
        else:
            history = spark.createDataFrame([], HISTORY_SCHEMA)
        if exported:
            history, batches = committed_rows(*exported).unionByName(history), exported[1].unionByName(batches)
        return cls(spark, history, batches, root, exported, listed, notes or {})

    @classmethod
    def from_frames(cls, history: DataFrame, batches: DataFrame, root: str | None = None) -> "Ledger":
        """A ledger whose stored rows and batch list are given as DataFrames,
        e.g. an exported history; new batches are written under ``root``."""
        spark = history.sparkSession
        h = history.select(F.col("batch_seq").cast("bigint"), *LEDGER_COLUMNS)
        b = batches.select(F.col("batch_seq").cast("bigint"), "feed", "source_path",
                           F.col("written_at").cast("timestamp"), F.col("committed").cast("boolean"))
        return cls(spark, h, b, root, (h, b))

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Ledger":
        """Open the ledger stored under ``root``; an absent folder is an empty
        ledger.  Any other read problem raises instead of being taken as
        "no ledger", so a batch is never loaded unmatched by mistake."""
        root_path, fs = _jvm_fs(spark, root)
        if not fs.exists(root_path):
            return cls.empty(spark, root)
        jvm = spark.sparkContext._jvm
        manifests = {}
        batches_dir = jvm.org.apache.hadoop.fs.Path(root_path, "batches")
        if fs.exists(batches_dir):
            for st in fs.listStatus(batches_dir):
                name = st.getPath().getName()
                if not name.endswith(".json") or not name[:-5].isdigit():
                    continue
                stream = fs.open(st.getPath())
                try:
                    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
                    # A load that stopped while it wrote its manifest leaves it empty.
                    manifests[int(name[:-5])] = json.loads(reader.readLine() or "{}")
                finally:
                    stream.close()
        data_path = jvm.org.apache.hadoop.fs.Path(root_path, "data")
        folders = [st.getPath() for st in fs.listStatus(data_path)] if fs.exists(data_path) else []
        committed = {int(p.getName().partition("=")[2]) for p in folders
                     if p.getName().startswith("batch_seq=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))}
        if unnamed := sorted(seq for seq in committed if not manifests.get(seq)):
            raise LedgerReadError(f"committed batches without a manifest in {root}: {unnamed}")
        return cls._stored(spark, root, tuple(
            (seq, m.get("feed"), m.get("source_path"),
             dt.datetime.fromisoformat(m["written_at"]) if m.get("written_at") else None, seq in committed)
            for seq, m in sorted(manifests.items())),
            notes={seq: m["notes"] for seq, m in manifests.items() if m.get("notes") and seq in committed})

    # ---- reading -------------------------------------------------------
    def _brought(self, table: str, columns: str) -> DataFrame | None:
        """All rows of one of the tables that committed batches bring besides their rows."""
        folders = [f"{self.root}/{table}/batch_seq={seq}" for seq, note in self.notes.items() if table in note.get("tables", ())]
        if not folders:
            return None
        return (self.spark.read.schema(f"{columns}, batch_seq bigint").option("basePath", f"{self.root}/{table}")
                .parquet(*folders))

    def committed_history(self) -> DataFrame:
        """Rows of committed batches, without those of retired keys."""
        # Once a ledger stores batches, its history was read without uncommitted ones.
        rows = self.history if self.listed else committed_rows(self.history, self.batches)
        retired = self._brought("retired", "record_key string")
        if retired is None:
            return rows
        last = retired.groupBy("record_key").agg(F.max("batch_seq").alias("_until")).withColumnRenamed("record_key", "_key")
        return rows.join(last, (rows["record_key"] == last["_key"]) & (rows["batch_seq"] <= last["_until"]), "left_anti")

    def current(self, with_version: bool = False) -> DataFrame:
        """The current ledger (75 columns; ``batch_seq`` first if asked)."""
        latest = latest_per_key(self.committed_history())
        return latest if with_version else latest.select(*LEDGER_COLUMNS)

    def loaded_files(self) -> DataFrame:
        """Paths (``path``) that committed batches loaded, except batches withdrawn since."""
        withdrawn = [note["withdraws"] for note in self.notes.values() if note.get("withdraws") is not None]
        paths = self.batches.where("committed and source_path is not null").select("batch_seq", F.col("source_path").alias("path"))
        files = self._brought("files", "path string")
        if files is not None:
            paths = paths.unionByName(files)
        return paths.where(~F.col("batch_seq").isin(withdrawn)).select("path").distinct()

    def next_batch_seq(self) -> int:
        """One more than the greatest batch number ever used, committed or not."""
        if self.listed:  # batches stored here were numbered after all exported ones
            return max(seq for seq, *_ in self.listed) + 1
        top = self.batches.agg(F.max("batch_seq")).first()[0]
        return 1 if top is None else int(top) + 1

    # ---- writing -------------------------------------------------------
    def append(self, rows: DataFrame, feed: str, source_path: str | None = None,
               written_at: dt.datetime | None = None, files: DataFrame | None = None,
               retired: DataFrame | None = None, withdraws: int | None = None) -> "Ledger":
        """Write ``rows`` (ledger layout) as the next batch and commit it.

        ``files`` (path) records the files it loads, ``retired`` (record_key) takes keys out of
        the ledger, and ``withdraws`` names a batch whose files no longer count as loaded.

        The data is written with the default error-if-exists mode, so a batch
        folder is never overwritten; the committer's ``_SUCCESS`` marker is
        the commit.  Returns the ledger including the new batch, whose rows
        are read back from storage (which also cuts the lineage).
        """
        if self.root is None:
            raise ValueError("this ledger has no storage root to write to")
        seq = self.next_batch_seq()
        written_at = written_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        tables = {name: df for name, df in (("files", files), ("retired", retired)) if df is not None}
        note = {k: v for k, v in (("tables", list(tables)), ("withdraws", withdraws)) if v not in (None, [])}
        self._write_manifest(seq, feed, source_path, written_at, note)
        for name, df in tables.items():
            df.write.parquet(f"{self.root}/{name}/batch_seq={seq}")
        target = f"{self.root}/data/batch_seq={seq}"
        conform_to_schema(rows).write.parquet(target)
        path, fs = _jvm_fs(self.spark, target + "/_SUCCESS")
        if not fs.exists(path):
            raise RuntimeError(f"batch {seq} was written without a commit marker")
        free_shuffled_rows(self.spark)
        return Ledger._stored(self.spark, self.root, (*self.listed, (seq, feed, source_path, written_at, True)), self.exported,
                              self.notes | ({seq: note} if note else {}))

    def _write_manifest(self, seq: int, feed: str, source_path: str | None, written_at: dt.datetime,
                        note: dict | None = None) -> None:
        path, fs = _jvm_fs(self.spark, f"{self.root}/batches/{seq}.json")
        text = json.dumps({"batch_seq": seq, "feed": feed, "source_path": source_path,
                           "written_at": written_at.isoformat()} | ({"notes": note} if note else {}))
        out = fs.create(path, False)
        try:
            out.write(bytearray((text + "\n").encode("utf-8")))
        finally:
            out.close()

    def pending_batches(self) -> DataFrame:
        """Batches whose write never completed, with the next free batch number."""
        nxt = self.next_batch_seq()
        return (self.batches.where(~F.col("committed"))
                .select("batch_seq", "feed", "source_path",
                        F.lit(nxt).cast("bigint").alias("next_batch_seq")))

    def compact(self, new_root: str) -> "Ledger":
        """Write the current view as the single first batch of a new ledger, which remembers the
        files that were loaded."""
        fresh = Ledger.empty(self.spark, new_root)
        return fresh.append(self.current(), feed="compaction", source_path=self.root, files=self.loaded_files())
