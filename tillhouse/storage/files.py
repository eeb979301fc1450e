"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Lists directories and reads and writes small JSON records through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, for programs that do not share the session's default file system."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def count(self, directory: str) -> int:
        """Count the files under a directory recursively."""
        fs, hadoop_path = self._open(directory)
        return fs.getContentSummary(hadoop_path).getFileCount()

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.isDirectory(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._open(directory)
        if not fs.exists(hadoop_path):
            return []
        # Joining the paths in the JVM takes one Py4J call; fetching them individually takes thousands.
        paths = self._hadoop.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        names = (line.rsplit("/", 1)[-1] for line in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_record(self, path: str) -> dict:
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_record(self, path: str, record: dict) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        fs, hadoop_path = self._open(path)
        temp_path = self._hadoop.Path(
            hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record, default=str).encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"{path} was written by another run")

    def move(self, path: str, destination: str) -> None:
        """Rename a file or directory, or merge a directory into an existing one. Files are never overwritten."""
        fs, src_path = self._open(path)
        dest_path = self._hadoop.Path(destination)
        if not fs.exists(dest_path):
            if not (fs.exists(parent := dest_path.getParent()) or fs.mkdirs(parent)):
                raise OSError(f"Could not make the folder for {destination}")
            if not fs.rename(src_path, dest_path):
                raise OSError(f"Could not rename {path} to {destination}")
        elif fs.isDirectory(dest_path):
            for name in self.names(path):
                self.move(f"{path}/{name}", f"{destination}/{name}")
        else:
            raise FileExistsError(destination)

    def _open(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
