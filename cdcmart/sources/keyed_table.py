"""Tables with one current row per key, kept at a cost that follows the changes, not the table.

New rows are appended to a small table of changes beside the main one. Reading folds them in:
rows whose key has no change pass through a join with the changed keys, so only the changes
and the rows they replace are compared. When the changes have grown to a share of the main
table, both are merged into a new version of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcmart.operators.state import latest_per_key, upsert
from cdcmart.sources import tables
from cdcmart.sources.lake import Lake


class KeyedTable:
    """Rows per key of ``table``; of two rows with a key, the one with the greater ``_version`` counts.

    Putting the same changes twice changes nothing, so a batch may be repeated after a failure.
    One writer at a time; readers see a state before or after each change.
    """

    def __init__(self, lake: Lake, table: str, keys: list[str] | tuple[str, ...], merge_share: float = 0.1):
        self.lake = lake
        self.table = table
        self.keys = list(keys)
        self.merge_share = merge_share
        self.changes = f"{table}_changes"

    def put(self, rows: DataFrame) -> bool:
        """Add the newest of ``rows`` per key; returns whether there were any."""
        if rows.isEmpty():
            return False
        newest = latest_per_key(rows, self.keys)
        if not self.lake.exists(self.table):
            self.lake.replace(newest, self.table)
            return True
        self.lake.append(newest, self.changes)
        if self.lake.count(self.changes) > self.merge_share * self.lake.count(self.table):
            self.merge()
        return True

    def read(self) -> DataFrame:
        """The current row of every key."""
        rows = self.lake.read(self.table)
        if not self.lake.exists(self.changes):
            return rows
        if self.reads_in_parts():
            return self._read_in_parts(rows, self.lake.read(self.changes))
        newest = latest_per_key(self.lake.read(self.changes), self.keys)
        changed = newest.select(*self.keys)
        replaced = upsert(rows.join(changed, self.keys, "left_semi").select(rows.columns), newest, self.keys)
        return rows.join(changed, self.keys, "left_anti").select(rows.columns).unionByName(replaced)

    def reads_in_parts(self) -> bool:
        """Whether there are too many changes to send them to every task.

        ``read`` then returns rows partitioned by the first key column, in parts that a task can hold.
        """
        return self.lake.exists(self.changes) and self.lake.count(self.changes) > tables.ROWS_PER_TASK

    def _read_in_parts(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        """Rows and changes shuffled once, together; of equal versions the row of the main table counts."""
        both = rows.withColumn("_in_main", F.lit(True)).unionByName(changes.withColumn("_in_main", F.lit(False)))
        size = self.lake.count(self.table) + self.lake.count(self.changes)
        return latest_per_key(tables.spread(both, self.keys[0], size), self.keys).select(rows.columns)

    def merge(self) -> None:
        """Write the current rows as the main table and start with no changes again.

        A stop between the two steps does no harm: the changes are then folded in once more.
        """
        if self.lake.exists(self.changes):
            self.lake.replace(self.read(), self.table)
            self.lake.replace(self.lake.read(self.changes).limit(0), self.changes)
