"""Versioned Parquet tables with atomic multi-table commits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillprint.runtime import filesystem
from quillprint.sources.sinks import safe_overwrite_writer


class VersionedFolder:
    """A single-writer store for numbered versions of a set of tables.

    Version ``n`` of a table is stored in ``<folder>/<table>/version=n``, and is committed once the
    marker ``<folder>/_complete/n`` exists. An interrupted write therefore leaves all earlier
    versions intact. Committed versions are never deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        names = filesystem.list_names(self.spark, f"{self.folder}/_complete")
        return sorted(int(name) for name in names if name.isdigit())

    def has(self, version: int) -> bool:
        return filesystem.exists(self.spark, self._marker(version))

    def newest(self) -> int:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self.folder} holds no complete version.")
        return versions[-1]

    def read(self, name: str, *versions: int) -> DataFrame:
        """Read the given ``versions`` of a table, defaulting to the latest."""
        paths = [self._path(name, version) for version in versions or [self.newest()]]
        return self.spark.read.parquet(*paths)

    def read_all(self, name: str) -> DataFrame:
        """Read all versions of a table, assuming each was committed before the next was started."""
        latest_version = self.newest()
        schema = self.read(name, latest_version).schema.add("version", "long")
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        return df.filter(F.col("version") <= latest_version).drop("version")

    def write(self, version: int, **tables: DataFrame) -> None:
        """Write and commit a new version, overwriting partial output from any failed attempt."""
        if self.has(version):
            raise FileExistsError(
                f"Version {version} of {self.folder} is complete already."
            )
        for name, df in tables.items():
            path = self._path(name, version)
            safe_overwrite_writer(df, path).parquet(path)
        filesystem.create_marker(self.spark, self._marker(version))

    def append(self, **tables: DataFrame) -> None:
        """Write and commit the next version."""
        self.write(max(self.versions(), default=-1) + 1, **tables)

    def _path(self, name: str, version: int) -> str:
        return f"{self.folder}/{name}/version={version}"

    def _marker(self, version: int) -> str:
        return f"{self.folder}/_complete/{version}"
