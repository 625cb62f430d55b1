"""Store full loads as numbered table versions so that a bad load can be rolled back.

Each load writes to its own directory under ``data``. After the write succeeds, the version is
committed by creating the marker directory ``versions/<number>-<data directory>``. The highest
number is the current version. Concurrent writers are not supported.
"""

from pyspark.sql import DataFrame, SparkSession

from tidyload.sources import filesystem


class VersionedTable:
    """A table whose previous versions stay readable until they expire."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._own_folders: dict[str, filesystem.TemporaryFolder] = {}

    def versions(self) -> list[int]:
        """Return the unexpired version numbers in ascending order. The last is the current one."""
        return list(self._data_folders())

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number. A failed write adds no version."""
        folder = filesystem.TemporaryFolder(self._spark, f"{self._path}/data", "load")
        name = folder.path.rpartition("/")[2]
        self._own_folders[name] = folder
        df.write.mode("append").parquet(folder.path)
        return self._add_version(name)

    def roll_back(self, version: int) -> int:
        """Publish an earlier version's rows as the next version, without copying them."""
        return self._add_version(self._data_folder(version))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        version = max(self.versions(), default=1) if version is None else version
        return self._spark.read.parquet(
            f"{self._path}/data/{self._data_folder(version)}"
        )

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest ``keep`` versions and delete unreferenced data.

        This includes data from failed loads. Only directories written by this instance are deleted;
        unreferenced paths from earlier runs are returned for the table's owner to delete.
        """
        if keep < 1:
            raise ValueError("the current version cannot expire")
        for version in self.versions()[:-keep]:
            filesystem.make_folder(self._spark, f"{self._path}/expired/{version}")
        unreferenced = set(self._list("data")) - set(self._data_folders().values())
        unowned = unreferenced - set(self._own_folders)
        for name in unreferenced - unowned:
            self._own_folders.pop(name).remove()
        return [f"{self._path}/data/{name}" for name in sorted(unowned)]

    def _add_version(self, data_folder: str) -> int:
        version = max(self.versions(), default=0) + 1
        filesystem.make_folder(
            self._spark, f"{self._path}/versions/{version}-{data_folder}"
        )
        return version

    def _data_folder(self, version: int) -> str:
        folders = self._data_folders()
        if version not in folders:
            raise ValueError(f"there is no version {version}, only {list(folders)}")
        return folders[version]

    def _data_folders(self) -> dict[int, str]:
        entries = (name.split("-", 1) for name in self._list("versions"))
        expired = set(self._list("expired"))
        return dict(
            sorted((int(n), folder) for n, folder in entries if n not in expired)
        )

    def _list(self, folder: str) -> list[str]:
        return filesystem.list_names(self._spark, f"{self._path}/{folder}")
