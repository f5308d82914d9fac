"""A table with one row per key, whose upsert cost is roughly proportional to the change size."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame

from personmonth.operators.ranking import first_per_group
from personmonth.operators.staging import materialize
from personmonth.operators.upsert import upsert
from personmonth.sources.sliced_table import PartitionedTable
from personmonth.sources.storage import Folder

# Each layer has more than this many times the rows of the next newer layer.
COMPACTION_RATIO = 3


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that appends changes as layers and deduplicates by ``newest_first``.

    A new layer is compacted with older layers that are not much larger. This keeps the layer count
    low, write amplification logarithmic and total storage close to the table's logical size.
    """

    folder: Folder
    schema: str
    keys: Sequence[str]
    newest_first: str

    @cached_property
    def layers(self) -> PartitionedTable:
        return PartitionedTable(self.folder, self.schema, slice_by="layer")

    def read(self) -> DataFrame:
        """Return the latest row for each key, as of the last committed merge."""
        base_df, *delta_dfs = self.layers.read_each() or [self.layers.read()]
        return self._newest_of(base_df, delta_dfs)

    def merge(self, changes: DataFrame) -> None:
        """Upsert changes atomically, tolerating out-of-order and duplicate changes."""
        latest_df = first_per_group(
            changes.select(*self.layers.columns), self.keys, self.newest_first
        )
        layer_ids, ids_to_compact = self.layers.slices(), []
        if layer_ids:
            latest_df = materialize(latest_df)
            if not (n_rows := latest_df.count()):
                return
            for layer_id in reversed(layer_ids):
                if (
                    n_layer_rows := self.layers.read([layer_id]).count()
                ) > COMPACTION_RATIO * n_rows:
                    break
                ids_to_compact, n_rows = [
                    layer_id,
                    *ids_to_compact,
                ], n_rows + n_layer_rows
        base_df, *delta_dfs = (
            *(self.layers.read([layer_id]) for layer_id in ids_to_compact),
            latest_df,
        )
        self.layers.put(
            max(layer_ids, default=0) + 1,
            self._newest_of(base_df, delta_dfs),
            ids_to_compact,
        )

    def _newest_of(
        self, base_df: DataFrame, delta_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        if not delta_dfs:
            return base_df
        return upsert(
            base_df, reduce(DataFrame.union, delta_dfs), self.keys, self.newest_first
        )
