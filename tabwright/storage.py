"""Helpers for folders and small files on any Hadoop file system configured in Spark."""

from __future__ import annotations

import json
import tempfile
import uuid
from typing import Any

from pyspark.sql import SparkSession

MAX_DOCUMENT_BYTES = 64 * 2**20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors see, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tabwright-"))
    return context.getCheckpointDir()


def generate_run_name(prefix: str) -> str:
    """Generate a unique run name that is valid as both a folder and a namespace name."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder for one run's outputs."""
    return f"{get_shared_folder(spark)}/{generate_run_name(prefix)}"


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme and without a trailing slash."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def claim_output(spark: SparkSession, path: str) -> str:
    """Mark ``path`` as a library-managed output that later runs may overwrite, and return it.

    Raises ``FileExistsError`` if the path is non-empty and unmarked, so that a mistyped path
    cannot cause data loss. The marker is a hidden file next to the output.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    parent, _, name = qualify_path(spark, path).rpartition("/")
    _, marker = _resolve_hadoop_path(spark, f"{parent}/.{name}.tabwright")
    if not file_system.exists(marker):
        if (
            file_system.exists(hadoop_path)
            and len(file_system.listStatus(hadoop_path)) > 0
        ):
            raise FileExistsError(
                f"{path} was not written by this library and is left alone."
            )
        file_system.create(marker, True).close()
    return path


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder of small files, such as a saved model, to ``target``, which must not exist."""
    if exists(spark, target):
        raise FileExistsError(f"{target} already exists and is left alone.")
    copy_args = (
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def list_completed_outputs(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subfolders of ``folder`` that contain a ``_SUCCESS`` marker."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/*/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(pattern)
    ]


def write_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as model metrics, to a single file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_document(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON document, or return ``None`` if it is missing or invalid (a partial write)."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_bytes(spark, path, MAX_DOCUMENT_BYTES))
    except json.JSONDecodeError:
        return None


def read_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a file's contents, raising ``ValueError`` if it is larger than ``max_bytes``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes.")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
