"""A Parquet table of running totals with exactly-once batch updates."""

import json
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.runtime import create_literal_df, materialize
from cordonlens.sources.paths import Location, NewFolder
from cordonlens.sources.schemas import to_ddl

_WRITE_PREFIX = "write=w"


class Manifest(NamedTuple):
    """Table snapshot that maps each partition to its write directory and each source to its committed offset."""

    number: int
    keys: list[str]
    partitions: dict[str, str]
    sources: dict[str, int]


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


class TotalsTable:
    """Aggregate table with one row per key and additive measures.

    Each update writes the affected partitions to a new directory, then commits a manifest that references them.
    Readers use only the latest manifest, so updates are atomic even if a job is interrupted, and committed files
    are never modified. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Mapping[str, str],
        measures: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.keys = keys
        self.measures = measures
        self.partition_by = partition_by
        self._manifests = self.folder / "_manifests"
        self._newest = 0
        self._begun: list[NewFolder] = []
        self._own_writes: list[NewFolder] = []

    def manifest(self) -> Manifest:
        """Return the latest manifest. Its `number` is 0 if the table has not been created."""
        # Streaming produces many manifests, so list them once and then only probe for the next version.
        if not self._newest:
            self._newest = max(
                (
                    int(name.removesuffix(".json"))
                    for name in self._manifests.glob("*.json")
                ),
                default=0,
            )
        while (self._manifests / _manifest_name(self._newest + 1)).exists():
            self._newest += 1
        if not self._newest:
            return Manifest(0, list(self.keys), {}, {})
        return Manifest(
            **json.loads((self._manifests / _manifest_name(self._newest)).read_text())
        )

    def open_for_writing(self, sole_source: str | None = None) -> Manifest:
        """Create the table if it does not exist; otherwise verify that its keys match the configured keys.

        If `sole_source` is set, also verify that no other source has written to the table.
        """
        manifest = self.manifest()
        if manifest.keys != list(self.keys):
            raise ValueError(f"{self.folder} is keyed by {', '.join(manifest.keys)}")
        if sole_source and (other_sources := manifest.sources.keys() - {sole_source}):
            raise ValueError(
                f"{self.folder} was fed by {min(other_sources)}; go on with that, or use a new folder"
            )
        if not manifest.number:
            self._commit(manifest := manifest._replace(number=1))
        return manifest

    def read(self, partitions: Collection[Sequence] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not affect the DataFrame."""
        return self._read(self._stored(self.manifest(), partitions))

    def add(
        self,
        df: DataFrame,
        offsets: dict[str, int],
        partitions: Collection[Sequence] | None = None,
    ) -> None:
        """Add rows to the per-key totals and record each source's offset in the same commit.

        A batch whose offsets are already committed is skipped. Pass the partitions that the rows can belong to as
        `partitions` to avoid an extra scan.
        """
        current = self.open_for_writing()
        replayed_sources = [
            name
            for name, offset in offsets.items()
            if current.sources.get(name, -1) >= offset
        ]
        if len(replayed_sources) == len(offsets):
            return
        if replayed_sources:
            raise ValueError(
                f"part of this delivery is in {self.folder} already: {', '.join(replayed_sources)}"
            )

        df = df.selectExpr(*self.keys, *self.measures)
        if partitions is None and self.partition_by and current.partitions:
            df = materialize(self._totals(df))
            partitions = df.select(*self.partition_by).distinct().collect()
        existing = self._stored(current, partitions)
        try:
            written = self._write(
                self._totals(df.unionByName(self._read(existing)) if existing else df)
            )
            if unmerged := written.keys() & current.partitions.keys() - existing.keys():
                raise ValueError(
                    f"rows fell outside the partitions named for them: {', '.join(sorted(unmerged))}"
                )
            updated = Manifest(
                current.number + 1,
                current.keys,
                current.partitions | written,
                current.sources | offsets,
            )
            self._commit(updated)
        finally:
            self.discard_unfinished()

    def discard_unfinished(self) -> None:
        """Delete this instance's uncommitted writes, regardless of how the job was interrupted."""
        while self._begun:
            write_dir = self._begun.pop()
            if write_dir.name in self.manifest().partitions.values():
                self._own_writes.append(write_dir)
            else:
                write_dir.discard()

    def discard_superseded(self, spare: int) -> None:
        """Delete this instance's unreferenced writes, retaining the latest `spare` writes for slow readers."""
        referenced_dirs = set(self.manifest().partitions.values())
        for write_dir in self._own_writes[: max(0, len(self._own_writes) - spare)]:
            if write_dir.name not in referenced_dirs:
                write_dir.discard()
                self._own_writes.remove(write_dir)

    def unused_folders(self) -> list[str]:
        """List write and partition directories that were superseded or left uncommitted by a killed job.

        These are never read, and the table's owner can safely delete them while no job is running.
        """
        partition_dirs = self.manifest().partitions
        unused = []
        for name in self.folder.glob(f"{_WRITE_PREFIX}*"):
            write_dir = self.folder / name
            if name in partition_dirs.values():
                unused += [
                    f"{write_dir}/{part}"
                    for part in self._partitions_in(write_dir)
                    if partition_dirs[part] != name
                ]
            else:
                unused.append(str(write_dir))
        return unused

    def _stored(
        self, manifest: Manifest, partitions: Collection[Sequence] | None
    ) -> dict[str, str]:
        """Map each requested partition that exists to its write directory."""
        names = (
            manifest.partitions
            if partitions is None
            else map(self._partition_name, partitions)
        )
        return {
            name: manifest.partitions[name]
            for name in names
            if name in manifest.partitions
        }

    def _partition_name(self, values: Sequence) -> str:
        return "/".join(
            f"{column}={value}"
            for column, value in zip(self.partition_by, values, strict=True)
        )

    def _read(self, partition_dirs: Mapping[str, str]) -> DataFrame:
        columns = {**self.keys, **self.measures}
        if not partition_dirs:
            return create_literal_df(self.spark, [], to_ddl(columns))
        paths = [
            f"{self.folder}/{write_dir}/{partition}"
            for partition, write_dir in partition_dirs.items()
        ]
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", str(self.folder)
        )
        return reader.parquet(*paths).selectExpr(*columns)

    def _totals(self, df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.expr(f"CAST(sum({name}) AS {dtype}) AS {name}")
            for name, dtype in self.measures.items()
        )
        return df.groupBy(*self.keys).agg(*sum_exprs)

    def _write(self, totals_df: DataFrame) -> dict[str, str]:
        """Write to a new directory. Rebalancing produces one file per small partition and splits large ones."""
        if self.partition_by:
            totals_df = totals_df.hint("rebalance", *self.partition_by)
        write_dir = NewFolder(self.folder, _WRITE_PREFIX)
        self._begun.append(write_dir)
        totals_df.write.parquet(str(write_dir), partitionBy=list(self.partition_by))
        return dict.fromkeys(self._partitions_in(write_dir), write_dir.name)

    def _partitions_in(self, write_dir: Location) -> list[str]:
        pattern = self._partition_name("*" * len(self.partition_by))
        return write_dir.glob(pattern) if pattern else [""]

    def _commit(self, manifest: Manifest) -> None:
        self._manifests.create_file(
            _manifest_name(manifest.number), json.dumps(manifest._asdict(), indent=1)
        )
