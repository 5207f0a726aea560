"""File and folder utilities for whichever Hadoop file system Spark is configured to use."""

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from ringbook.errors import RingbookError


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entries, excluding hidden ones that Spark skips. Return an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (
        entry.rpartition("/")[2]
        for entry in _get_status_paths(spark, fs.listStatus(hadoop_path))
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(_get_status_paths(spark, fs.globStatus(hadoop_path)))


def get_total_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return (
        0
        if statuses is None
        else sum(map(int, _map_statuses(spark, statuses, "getLen")))
    )


def get_partition_columns(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Infer the partition columns from a folder's Hive-style layout, outermost first."""
    for name in list_names(spark, folder):
        if "=" in name:
            return name.partition("=")[0], *get_partition_columns(
                spark, f"{folder}/{name}"
            )
    return ()


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map file name to size in bytes for a folder (non-recursively) or a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        raise RingbookError(f"{folder} does not exist")
    statuses = fs.listStatus(hadoop_path)
    entries = zip(
        _get_status_paths(spark, statuses),
        *(_map_statuses(spark, statuses, getter) for getter in ("isFile", "getLen")),
    )
    return {
        entry.rpartition("/")[2]: int(size)
        for entry, is_file, size in entries
        if is_file == "true"
    }


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def claim_folder(spark: SparkSession, folder: str, marker: str) -> None:
    """Create a marker file in a new or empty folder. Raise if the folder is non-empty and has no marker."""
    if not path_exists(spark, f"{folder}/{marker}"):
        if list_names(spark, folder):
            raise RingbookError(f"{folder} is not empty and has no {marker}")
        create_marker_file(spark, f"{folder}/{marker}")


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise RingbookError(f"could not move {source} to {target}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _seq_to_strings(seq: JavaObject) -> list[str]:
    """Convert a Scala sequence to a list of strings in one Py4J call rather than one per element."""
    joined = seq.mkString("\0")
    return joined.split("\0") if joined else []


def _get_status_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    if statuses is None:
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return _seq_to_strings(
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths)
    )


def _map_statuses(spark: SparkSession, statuses: JavaObject, getter: str) -> list[str]:
    """Call ``getter`` on each ``FileStatus`` and return the results as strings. The loop runs in the JVM."""
    method = _get_java_class(
        spark, "org.apache.hadoop.fs.FileStatus"
    )._java_lang_class.getMethod(getter, None)
    handle = (
        _get_java_class(spark, "java.lang.invoke.MethodHandles")
        .publicLookup()
        .unreflect(method)
    )
    interface = _get_java_class(spark, "scala.Function1")._java_lang_class
    function = _get_java_class(
        spark, "java.lang.invoke.MethodHandleProxies"
    ).asInterfaceInstance(interface, handle)
    return _seq_to_strings(
        _get_java_class(spark, "scala.Predef").genericWrapArray(statuses).map(function)
    )
