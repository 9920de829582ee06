"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read the first ``count`` bytes of a file, or of the first data file under a directory.

    Return empty bytes if no data file is found.
    """
    while is_directory(spark, path):
        names = [
            name
            for name in list_directory(spark, path)
            if not name.startswith(("_", "."))
        ]
        if not names:
            return b""
        path = f"{path}/{names[0]}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, temp_path = _get_fs_and_path(spark, f"{folder}/.{uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    _, target_path = _get_fs_and_path(spark, f"{folder}/{name}")
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{folder}/{name} was written by another run")


def atomic_replace(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, atomically overwriting any existing file."""
    _, source_path = _get_fs_and_path(spark, source)
    fs, target_path = _get_fs_and_path(spark, target)
    if not fs.exists(target_path) and fs.rename(source_path, target_path):
        return
    # Only Hadoop's FileContext API supports renaming over an existing file.
    rename_option = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    context = _get_hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(source_path, target_path, options)


def no_checksum_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options that disable hidden ``.crc`` checksum files on the local file system.

    Other file systems are unaffected, as are sessions that already set ``fs.file.impl``.
    """
    if spark._jsparkSession.sessionState().newHadoopConf().get("fs.file.impl"):
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


class ManagedTempDir:
    """A uniquely named temporary directory. These are the only paths this library deletes.

    The directory is deleted when its ``with`` block exits, or otherwise on application shutdown.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/roadrhythm-{uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self):
        return self

    def __exit__(self, *_exc_info) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
