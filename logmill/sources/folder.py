"""Lightweight file operations on any file system accessible to the Spark session."""

from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def normalize_uri(uri: str) -> str:
    """Return a canonical URI with a trailing slash, so that subpaths can be matched by prefix."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}/"


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified, escaped URI in the format of ``DataFrame.inputFiles``."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the directory, or the entry ``name`` within it, exists."""
        return self._fs.exists(self._below(name))

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        # Fetch all paths as one string: Py4J calls are slow and streaming jobs create many entries.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def data_file_sizes(self) -> list[int]:
        """Return the size in bytes of each top-level file, excluding hidden and metadata files."""
        return [file.getLen() for file in self._fs.globStatus(self._below("[^_.]*"))]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._below(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        stream = self._fs.create(self._below(f".draft-{name}"), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f".draft-{name}", name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within the directory. The destination must not exist."""
        if not self._fs.rename(self._below(name), self._below(new_name)):
            raise OSError(f"Could not create {new_name} in {self.uri()}")

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on one the caller has just written."""
        self._fs.delete(self._path, True)

    def _below(self, name: str):
        return self._new_path(self._path, name)
