"""A partitioned Parquet table with atomic partition-level updates.

Overwriting partitions in place would corrupt the table if a job failed partway, and a job cannot
overwrite files that it is reading. Each update therefore writes its partitions (slices) to a new
folder, then commits a manifest with the path of every partition. Readers use the latest manifest.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from personmonth.operators.ranking import first_per_group
from personmonth.operators.staging import materialize
from personmonth.operators.upsert import upsert
from personmonth.sources.storage import Folder, OwnFolder

# Retain superseded files for this many versions so that in-flight reads can finish.
RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class PartitionedTable:
    """A versioned Parquet table that supports one writer at a time.

    Attributes:
        folder: Root folder of the table.
        schema: Table schema as a DDL string.
        slice_by: Partition expression, which must yield a non-null, low-cardinality integer. Each
            partition is rewritten as a unit.
    """

    folder: Folder
    schema: str
    slice_by: str = "year"
    _last_used: dict[OwnFolder, int] = field(
        default_factory=dict, init=False, compare=False
    )

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current()[0] > 0

    def slices(self) -> list[int]:
        """Return the sorted values of the non-empty partitions."""
        return sorted(self._current()[1])

    def slices_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values of ``rows``."""
        return sorted(
            row[0] for row in rows.selectExpr(self.slice_by).distinct().collect()
        )

    def read(self, slices: Collection[int] | None = None) -> DataFrame:
        """Read the latest snapshot, which stays valid for ``RETAINED_VERSIONS`` more updates."""
        paths = self._current()[1]
        return self._read(
            [paths[key] for key in paths if slices is None or key in slices]
        )

    def read_each(self) -> list[DataFrame]:
        """Like :meth:`read`, but return one DataFrame per partition, in partition order."""
        return [self._read([path]) for _, path in sorted(self._current()[1].items())]

    def replace(self, rows: DataFrame, slices: Collection[int] = ()) -> list[int]:
        """Overwrite the partitions present in ``rows`` and clear any others listed in ``slices``.

        Returns the partitions that were written.
        """
        partitioned_df = rows.selectExpr(*self.columns, f"{self.slice_by} AS slice")
        return self._update(partitioned_df.hint("rebalance", "slice"), slices)

    def put(
        self, partition: int, rows: DataFrame, slices: Collection[int] = ()
    ) -> None:
        """Overwrite one partition with ``rows``, without a shuffle, and clear other ``slices``."""
        self._update(
            rows.selectExpr(*self.columns, f"{partition} AS slice"),
            [partition, *slices],
        )

    def merge(
        self, updates: DataFrame, keys: Sequence[str], order_by: str
    ) -> list[int]:
        """Upsert rows, keeping the latest per key and rewriting only the affected partitions.

        The latest row is determined by the data alone, so updates may be reordered or replayed.
        The keys must determine the partition. Returns the affected partitions.
        """
        updates = updates.select(*self.columns)
        if not self.slices():
            return self.replace(first_per_group(updates, keys, order_by))
        updates = materialize(updates)
        return self.replace(
            upsert(self.read(self.slices_of(updates)), updates, keys, order_by)
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced partition folders. The table owner may delete those of earlier runs."""
        version, paths = self._current()
        active_paths = set(paths.values())
        return [
            (self.folder / path).path
            for version_dir in (self.folder / "data").names()
            if int(version_dir.partition("-")[0]) <= version
            for name in (self.folder / "data" / version_dir).names("slice=*")
            if (path := f"data/{version_dir}/{name}") not in active_paths
        ]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        if not paths:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(
            *((self.folder / p).path for p in paths)
        )

    def _update(
        self, partitioned_df: DataFrame, to_clear: Collection[int]
    ) -> list[int]:
        last_version, paths = self._current()
        version = last_version + 1
        version_dir = (self.folder / "data").new_child(f"{version:010d}")
        partitioned_df.write.partitionBy("slice").parquet(
            version_dir.path, mode="append"
        )
        new_paths = {
            int(name.removeprefix("slice=")): f"data/{version_dir.name}/{name}"
            for name in version_dir.names("slice=*")
        }
        paths = {
            key: path for key, path in paths.items() if key not in to_clear
        } | new_paths
        manifest = json.dumps({"slice_by": self.slice_by, "slices": paths})
        (self.folder / "versions").create_text(f"{version:010d}.json", manifest)
        self._last_used[version_dir] = version
        self._remove_own_superseded(
            {path.split("/")[1] for path in paths.values()}, version
        )
        return sorted(new_paths)

    def _remove_own_superseded(
        self, active_dirs: Collection[str], version: int
    ) -> None:
        for version_dir, last_used in list(self._last_used.items()):
            if version_dir.name in active_dirs:
                self._last_used[version_dir] = version
            elif version - last_used > RETAINED_VERSIONS:
                version_dir.remove()
                del self._last_used[version_dir]

    def _current(self) -> tuple[int, dict[int, str]]:
        manifest_dir = self.folder / "versions"
        names = manifest_dir.names("[0-9]*.json")
        if not names:
            return 0, {}
        manifest = json.loads(manifest_dir.read_text(names[-1]))
        if manifest["slice_by"] != self.slice_by:
            raise ValueError(f"{self.folder.path} is sliced by {manifest['slice_by']}")
        paths = {int(key): path for key, path in manifest["slices"].items()}
        return int(names[-1].removesuffix(".json")), paths
