"""File operations built on the Hadoop FileSystem API, so they work with any location Spark can read."""

import uuid
from contextlib import closing

from pyspark.sql import DataFrameWriter, SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when a job's required input does not exist."""


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        self._text = str(path).rstrip("/") or "/"
        self._path = self._hadoop("fs.Path")(self._text)
        fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_local = fs.getUri().getScheme() == "file"
        # Use the raw file system locally: checksum sidecar files would make a manually edited report unreadable.
        self._files = fs.getRawFileSystem() if self._is_local else fs

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.{class_name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, usable by libraries that are unaware of Hadoop's default file system."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def parent(self) -> "Location":
        return Location(
            self._spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths, relative to this directory, that match a pattern such as `dataset=*/month=*`."""
        depth = pattern.count("/") + 1
        matches = (
            self._files.globStatus(self._hadoop("fs.Path")(self._path, pattern)) or []
        )
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def create_file(self, name: str, text: str) -> None:
        """Atomically create a file in this directory. Raise `FileExistsError` if it already exists."""
        with NewFolder(self, "_staging-") as staging_dir:
            staged_file = staging_dir / name
            with closing(self._files.create(staged_file._path)) as stream:
                stream.write(text.encode())
            target = self / name
            if target.exists() or not self._files.rename(
                staged_file._path, target._path
            ):
                raise FileExistsError(f"{target} was written by another run")

    def publish_file(self, name: str, writer: DataFrameWriter) -> None:
        """Write a single-partition DataFrame as one file in this directory, atomically replacing any existing file."""
        with NewFolder(self, "_staging-") as staging_dir:
            writer.option("maxRecordsPerFile", 0).save(str(staging_dir))
            (part_file,) = staging_dir.glob("part-*")
            (staging_dir / part_file).move_to(self / name)

    def move_to(self, target: "Location") -> None:
        """Atomically rename this path to `target`, overwriting any existing file."""
        if self._is_local:
            if not self._files.rename(self._path, target._path):
                raise OSError(f"could not write {target}")
            return
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("fs.FileContext").getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(self._path, target._path, options)


class NewFolder(Location):
    """A uniquely named subdirectory. This is the only kind of path that the library deletes.

    When used as a context manager, the directory is temporary and is deleted on exit.
    """

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(parent._spark, f"{parent}/{self.name}")

    def __enter__(self) -> "NewFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        self._files.delete(self._path, True)
