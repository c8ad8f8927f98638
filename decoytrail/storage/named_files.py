"""Write files with caller-specified names from Spark tasks, on any file system available to the session.

Spark's writers generate their own file names, and Python workers cannot access the Hadoop FileSystem API. Tasks
therefore run a small Java class shipped next to this module, compiled on first use by Spark's bundled Janino compiler.
"""

import io
import zipfile
from functools import cache
from importlib.resources import files

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from decoytrail.storage import paths
from decoytrail.storage.scratch import new_scratch_path

WRITER_SOURCE = "NamedFileWriter.java"
WRITER_CLASS = "decoytrail.NamedFileWriter"


def build_file_write_df(chunks: DataFrame, output_dir: str) -> DataFrame:
    """Build a DataFrame that, when evaluated, writes files under ``output_dir`` and yields ``(file, note)`` for each.

    ``chunks`` has the columns ``file`` (a relative path), ``content`` (binary) and ``note`` (any type; the last value per
    file is kept). A file's chunks must be contiguous within one partition. They are streamed, so file size is unlimited.

    Each file is written under a hidden temporary name, using the session's configuration and credentials, and then
    replaces any existing file with the target name. Readers never see a partial file, and task retries are idempotent.
    """
    spark = chunks.sparkSession
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    writer = _create_writer(spark).into(
        paths.resolve(spark, output_dir)[1].toString(), hadoop_conf
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.row(
        chunks.select("file", "note")._jdf.schema()
    )
    return DataFrame(
        chunks.select("file", "content", "note")._jdf.mapPartitions(writer, encoder),
        spark,
    )


def _create_writer(spark: SparkSession) -> JavaObject:
    # Re-adding the same JAR only makes it visible to the calling thread's class loader.
    spark.sql(f'ADD JAR "{_get_writer_jar_uri(spark)}"')
    return (
        spark._jvm.Thread.currentThread()
        .getContextClassLoader()
        .loadClass(WRITER_CLASS)
        .newInstance()
    )


@cache
def _get_writer_jar_uri(spark: SparkSession) -> str:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(files(__package__).joinpath(WRITER_SOURCE).read_text("utf-8"))
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as jar:
        jar.writestr(
            f"{WRITER_CLASS.replace('.', '/')}.class",
            bytes(compiler.getBytecodes()[WRITER_CLASS]),
        )
    jar_path = f"{new_scratch_path(spark, 'writer')}.jar"
    paths.create_file(spark, jar_path, jar_buffer.getvalue())
    return paths.as_uri(spark, jar_path)
