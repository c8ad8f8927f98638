"""Path utilities built on the Hadoop FileSystem API, so they work on any file system available to the session."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system of ``path`` and the fully qualified Hadoop path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, resolved against Spark's default scheme and working directory."""
    return resolve(spark, path)[1].toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = resolve(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    create_file(spark, temp_path := f"{path}.{uuid.uuid4().hex}", text.encode())
    if not file_system.rename(resolve(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not create {path}")


def read_small_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string on the driver."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
