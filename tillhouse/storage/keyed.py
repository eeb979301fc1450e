"""Merge-on-read tables with one row per key, for small, frequent streaming upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.picks import last_per_key
from tillhouse.storage.table import Table

_CHANGE_NUMBER_COLUMN = "change_number"
_IS_PRESENT_COLUMN = "is_present"


class KeyedTable:
    """A table that appends upserted rows to ``changelog`` and returns the latest row per key on read.

    Filters on key columns are pushed down to the file scan. Every ``compact_every`` writes, compaction drops
    obsolete rows and sorts the rest by key.
    """

    def __init__(self, changelog: Table, key: Sequence[str], compact_every: int = 100):
        self._changes = changelog
        self._key = list(key)
        self._compact_every = compact_every

    def exists(self) -> bool:
        return self._changes.exists()

    def read(self) -> DataFrame:
        return self._newest().drop(_CHANGE_NUMBER_COLUMN, _IS_PRESENT_COLUMN)

    def upsert(
        self, df: DataFrame, *, delete: DataFrame | None = None, label: str = ""
    ) -> None:
        """Delete the keys in ``delete``, then upsert ``df``, in a single commit."""
        change_dfs = [df.withColumn(_IS_PRESENT_COLUMN, F.lit(True))]
        if delete is not None:
            change_dfs.append(
                delete.select(*self._key).withColumn(_IS_PRESENT_COLUMN, F.lit(False))
            )
        self._changes.append(
            union_all(change_dfs).withColumn(
                _CHANGE_NUMBER_COLUMN, F.lit(self._changes.version())
            ),
            label=label,
        )
        if self._changes.version() % self._compact_every == 0:
            self._changes.replace(
                self._newest().repartitionByRange(*self._key), cluster_by=self._key
            )

    def _newest(self) -> DataFrame:
        return last_per_key(
            self._changes.read(), self._key, [_CHANGE_NUMBER_COLUMN, _IS_PRESENT_COLUMN]
        ).filter(_IS_PRESENT_COLUMN)
