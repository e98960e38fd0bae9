"""The cell store: an append-only Parquet table of feature cells.

Layout under the store folder, partitioned by kind and by the local day of the key
time, so a lookup for a few days of one kind lists and reads only those folders::

    <path>/kind=item/dt=2024-03-21/part-*.parquet
    columns: user_id, item_id, attr_cate, attr_id, feature_ts, name, value, written_at

A write appends new files with one ``written_at`` for the whole batch and never
rewrites existing files. Reads resolve the newest write per cell (see
``cellar.operators.cells``), which gives per-cell upsert semantics: writing
``{a, b}`` and then ``{b, c}`` for a key reads back ``a``, the new ``b`` and ``c``.

Beside the store folder lie two small tables. ``<path>-written`` has the time of the latest
write, so that a write needn't look for it in the cells. ``<path>-current`` appears with the
first compaction, which writes a new folder and then names it there: whatever happens on the way,
reads find a whole store. Folders that compaction has replaced are left to their owner to remove,
once no reader uses them.

A store may sit on top of an existing table of cells (``base``), which it reads but
never writes; its own writes then win over the base by write time.

Concurrency: one writer per store at a time, and write times must increase between
writes, as with any append-only table without a transaction log.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.time import date_to_epoch, day_text, local_date
from cellar.operators.cells import KIND_KEYS, KINDS, latest_cells
from cellar.sources.tables import FEATURE_CELLS

CELL_COLUMNS = (
    "kind",
    "user_id",
    "item_id",
    "attr_cate",
    "attr_id",
    "feature_ts",
    "name",
    "value",
    "written_at",
)
_COLUMN_TYPES = {
    "kind": "string",
    "user_id": "string",
    "item_id": "bigint",
    "attr_cate": "int",
    "attr_id": "bigint",
    "feature_ts": "bigint",
    "name": "string",
    "value": "string",
    "written_at": "timestamp",
}
STORE_FILE_SCHEMA = FEATURE_CELLS + ", dt string"


def _valid_key(kind: Column) -> Column:
    cond = F.lit(False)
    for k, keys in KIND_KEYS.items():
        part = kind == F.lit(k)
        for c in keys:
            part = part & F.col(c).isNotNull()
        cond = cond | part
    return cond & F.col("feature_ts").isNotNull() & F.col("name").isNotNull()


def as_cells(df: DataFrame, kind: str | None = None) -> DataFrame:
    """Project rows onto the cell columns; absent key columns become typed nulls.

    ``kind`` fills the kind column when ``df`` has none.
    """
    cols = []
    for c in CELL_COLUMNS:
        if c == "written_at":
            continue
        if c in df.columns:
            cols.append(F.col(c).cast(_COLUMN_TYPES[c]).alias(c))
        elif c == "kind" and kind is not None:
            cols.append(F.lit(kind).alias(c))
        else:
            cols.append(F.lit(None).cast(_COLUMN_TYPES[c]).alias(c))
    return df.select(*cols)


class FeatureStore:
    """Append-only cell store at ``path``, keyed in local days of ``zone``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zone: str = "UTC",
        base: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.zone = zone
        self.base = base

    # ---------------------------------------------------------------- reads
    def _read(self, path: str, schema: str) -> DataFrame | None:
        """The table at ``path``, or None if there is none."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    def folder(self) -> str:
        """Where the store's files are: ``path``, or the folder of the latest compaction."""
        moves = self._read(f"{self.path}-current", "folder string, compacted_at timestamp")
        latest = moves.agg(F.max_by("folder", "compacted_at")).first()[0] if moves else None
        return latest or self.path

    def cells(
        self,
        kinds: Sequence[str] | None = None,
        first_day: _dt.date | str | None = None,
        last_day: _dt.date | str | None = None,
        names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Every written cell, optionally narrowed to kinds, key days and names.

        Kind and day filters prune the store's partition folders; a name list becomes
        an ``IN`` filter pushed to the Parquet reader.
        """
        parts = []
        files = self._read(self.folder(), STORE_FILE_SCHEMA)
        if files is not None:
            f = files
            if kinds:
                f = f.where(F.col("kind").isin(*kinds))
            if first_day is not None:
                f = f.where(F.col("dt") >= F.lit(day_text(first_day)))
            if last_day is not None:
                f = f.where(F.col("dt") <= F.lit(day_text(last_day)))
            parts.append(f.select(*CELL_COLUMNS))
        if self.base is not None:
            b = self.base.select(*CELL_COLUMNS)
            if kinds:
                b = b.where(F.col("kind").isin(*kinds))
            parts.append(b)
        if not parts:
            return self.spark.createDataFrame([], FEATURE_CELLS)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        # Key days as a key-time range: local midnights of the first day and of the day
        # after the last one. Both bounds fold to constants, so the range reaches the
        # Parquet reader of the store's files and of the base table alike.
        if first_day is not None:
            out = out.where(F.col("feature_ts") >= date_to_epoch(F.lit(day_text(first_day)), self.zone))
        if last_day is not None:
            out = out.where(F.col("feature_ts") < date_to_epoch(F.lit(day_text(last_day, 1)), self.zone))
        if names:
            out = out.where(F.col("name").isin(*names))
        return out

    def latest(self, **filters: object) -> DataFrame:
        """Current value of every cell (see ``latest_cells``)."""
        return latest_cells(self.cells(**filters))

    # --------------------------------------------------------------- writes
    def _last_write(self) -> _dt.datetime | None:
        """The latest write time: the one noted, or else that of the cells."""
        latest = F.unix_micros(F.max("written_at"))
        noted = self._read(f"{self.path}-written", "written_at timestamp")
        micros = noted.agg(latest).first()[0] if noted else None
        if micros is None:
            micros = self.cells().agg(latest).first()[0]
        if micros is None:
            return None
        return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros)

    def _note_write(self, written_at: _dt.datetime | None) -> _dt.datetime:
        """Choose the time of a write and note it before any cell is written."""
        last = self._last_write()
        if written_at is None:
            now = _dt.datetime.now(_dt.timezone.utc)
            written_at = max(now, last + _dt.timedelta(microseconds=1)) if last else now
        row = self.spark.range(1).select(F.greatest(F.lit(written_at), F.lit(last or written_at)).alias("written_at"))
        row.write.mode("overwrite").parquet(f"{self.path}-written")
        return written_at

    def _write(self, cells: DataFrame, folder: str) -> None:
        """Add cells to a folder, in files sized by their data: a day with many cells is written by
        many tasks, and one task writes several days with few."""
        dated = cells.withColumn("dt", F.date_format(local_date("feature_ts", self.zone), "yyyy-MM-dd"))
        dated.hint("rebalance", "kind", "dt").write.mode("append").partitionBy("kind", "dt").parquet(folder)

    def append(
        self,
        cells: DataFrame,
        written_at: _dt.datetime | None = None,
        kind: str | None = None,
    ) -> _dt.datetime:
        """Append a batch of cells as one write with one write time; returns that time.

        ``cells`` has ``name``, ``value``, ``feature_ts`` and the key columns of its kind
        (plus ``kind`` unless given here). Null values are skipped; a cell with an
        unknown kind or a missing key column fails the write.

        The write time is that of the clock, or just after the latest one in the store if
        that lies ahead of it, so the written values are always the current ones.
        """
        ts = self._note_write(written_at)
        rows = as_cells(cells, kind).where(F.col("value").isNotNull())
        checked_kind = F.when(
            F.col("kind").isin(*KINDS) & _valid_key(F.col("kind")), F.col("kind")
        ).otherwise(F.raise_error(F.lit("cell with an unknown kind or a missing key")))
        out = rows.select(
            *[
                checked_kind.alias("kind") if c == "kind" else F.col(c)
                for c in rows.columns
            ],
            F.lit(ts).cast("timestamp").alias("written_at"),
        )
        self._write(out, self.folder())
        return ts

    def compact(self) -> str:
        """Write a new folder in which each cell has only its current value, and switch to it.

        Lookups return what they returned before; writes that are no longer current are gone, also
        from :func:`changed_since`. The base table, now folded in, is no longer read. If this fails
        midway, the store goes on with the folder that it had. Returns the folder that was in use
        before; nothing reads it any more once all earlier reads have ended.
        """
        before = self.folder()
        after = f"{self.path}-{uuid.uuid4().hex}"
        self._write(latest_cells(self.cells()).select(*CELL_COLUMNS), after)
        move = self.spark.range(1).select(F.lit(after).alias("folder"), F.current_timestamp().alias("compacted_at"))
        move.write.mode("append").parquet(f"{self.path}-current")
        self.base = None
        return before
