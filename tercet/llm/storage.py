"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to a fully qualified URI as Spark would, so that tasks never mistake it for a local path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString().rstrip("/")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file under ``folder_uri`` for random-access reads."""
    file_system, path = fs.FileSystem.from_uri(f"{folder_uri}/{quote(name)}")
    return file_system.open_input_file(path)


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A retried task overwrites the output of its earlier attempt."""
    file_system, path = fs.FileSystem.from_uri(f"{folder_uri}/{quote(name)}")
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
