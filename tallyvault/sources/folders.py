"""File system helpers and temporary staging tables on storage shared by all executors."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyvault.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Location:
    """A file or directory on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        ]

    def size(self) -> int:
        """Return the total size of the file or directory in bytes."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def set_modified(self, epoch_millis: int) -> None:
        """Set the modification time, if the file system supports it."""
        self._files.setTimes(self._hadoop_path, epoch_millis, -1)

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The path must not already exist."""
        temp_path = self._hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``.

    Only a local session may go without the setting. It gets a new folder until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyvault-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """A temporary staging directory, deleted after its ``with`` block or on Spark shutdown."""

    def __init__(self, spark: SparkSession):
        self._folder = Location(spark, make_unique_path(spark, "scratch"))
        self._folder._files.mkdirs(self._folder._hadoop_path)
        self._folder._files.deleteOnExit(self._folder._hadoop_path)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back.

        The result is computed only once, survives executor loss, and has size statistics that
        Spark can use to choose a join strategy.
        """
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._folder.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder._files.delete(self._folder._hadoop_path, True)
        self._folder._files.cancelDeleteOnExit(self._folder._hadoop_path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in a scratch directory kept until the Spark application exits."""
    return Scratch(df.sparkSession).stage(df)
