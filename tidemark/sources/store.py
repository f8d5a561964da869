"""A keyed table stored as parquet, to which merges only append.

Layout under ``root``::

    rows/                  every merged row
    rows-<n>-<id>/         the same after the n-th compaction: then current rows and later merges
    compactions/           one row per finished compaction, naming its folder

Reading picks the live rows, so a merge costs as much as the rows it brings, in as many tasks as
they need. Merging the same rows again changes nothing a reader sees: a merge that was cut off is
simply repeated. One writer at a time is assumed. No file is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.sources.tables import latest_version

# False on rows that only say that their owner was replaced.
_HAS_VALUES = "_has_values"


class KeyedStore:
    """Current rows keyed by ``keys``; the row with the greatest ``version_col`` wins.

    With ``owner`` (leading columns of ``keys``), a merge replaces all rows of the owners it names:
    rows of an older version than the owner's newest are gone, even if no new row has their key.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], version_col: str, owner: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.version_col = version_col
        self.owner = list(owner)

    def _table(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def _compaction(self) -> tuple[int, str]:
        """The number and folder of the last compaction; ``(0, "rows")`` before the first."""
        done = self._table("compactions")
        last = done and done.orderBy(F.desc("number")).first()
        return (last["number"], last["folder"]) if last else (0, "rows")

    def _live(self, rows: DataFrame) -> DataFrame:
        if self.owner:
            newest = F.max(self.version_col).over(Window.partitionBy(*self.owner))
            rows = rows.withColumn("_newest", newest).where(F.col(self.version_col) == F.col("_newest")).drop("_newest")
        return latest_version(rows.where(_HAS_VALUES).drop(_HAS_VALUES), self.keys, self.version_col)

    def read(self) -> DataFrame | None:
        """The current table; ``None`` before the first merge."""
        rows = self._table(self._compaction()[1])
        return None if rows is None else self._live(rows)

    def read_or(self, empty: DataFrame) -> DataFrame:
        """The current table with the columns of ``empty``, which is the result before the first merge."""
        current = self.read()
        return empty if current is None else current.select(*empty.columns)

    def versions(self, wanted: DataFrame) -> DataFrame | None:
        """Every stored version of the rows whose keys appear in ``wanted``; ``None`` before the first merge."""
        rows = self._table(self._compaction()[1])
        return None if rows is None else rows.join(wanted.distinct(), wanted.columns, "left_semi")

    def read_matching(self, wanted: DataFrame) -> DataFrame | None:
        """Current rows whose values in the columns of ``wanted`` appear there."""
        rows = self.versions(wanted)
        if rows is None or set(wanted.columns) <= set(self.keys):
            return None if rows is None else self._live(rows)
        # Other columns may differ between the versions of a row, so all versions are compared first.
        versions = self.versions(rows.select(*self.keys))
        return self._live(versions).join(wanted.distinct(), wanted.columns, "left_semi")

    def merge(self, rows: DataFrame, replaced: DataFrame | None = None, again: bool = False) -> None:
        """Upsert ``rows``.

        With ``again``, rows whose key and version are stored already are not stored once more, so
        that merging a whole feed time after time does not make the table grow.

        ``replaced`` (owner columns and the version) names owners whose older rows go even if
        ``rows`` holds nothing of theirs.
        """
        incoming = latest_version(rows, self.keys, self.version_col).withColumn(_HAS_VALUES, F.lit(True))
        if replaced is not None:
            marks = replaced.select(*self.owner, self.version_col).distinct().withColumn(_HAS_VALUES, F.lit(False))
            incoming = incoming.unionByName(marks, allowMissingColumns=True)
        folder = self._compaction()[1]
        if again and (stored := self._table(folder)) is not None:
            same = [*self.keys, self.version_col]
            incoming = incoming.join(stored.where(_HAS_VALUES).select(*same), same, "left_anti").select(*incoming.columns)
        incoming.write.mode("append").parquet(f"{self.root}/{folder}")

    def compact(self) -> None:
        """Write the current rows to a new folder, so that later reads skip replaced versions."""
        current = self.read()
        if current is None:
            return
        number = self._compaction()[0] + 1
        folder = f"rows-{number}-{uuid.uuid4().hex[:8]}"
        current.withColumn(_HAS_VALUES, F.lit(True)).write.parquet(f"{self.root}/{folder}")
        done = self.spark.createDataFrame([(number, folder)], "number int, folder string")
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/compactions")
