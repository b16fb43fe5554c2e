"""Small-file I/O and listings, using the same Hadoop file systems that Spark uses for tables."""

import json
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from moodtape.errors import StudyError


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Check whether a path is a folder. The path must exist."""
    fs, hadoop_path = locate(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether any path matches a glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the path like `qualified_uri`, but without URL encoding, as Spark options expect."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it doesn't exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read a file's first `count` bytes, decompressing it if its extension matches a codec."""
    fs, hadoop_path = locate(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(count)
        )
    finally:
        stream.close()


def parquet_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return the footer and partition columns of a table's first file, or None if it has no files.

    Spark's schema inference gives the same result, but triggers a job.
    """
    fs, hadoop_path = locate(spark, path)
    files = fs.listFiles(hadoop_path, True)
    root = absolute_path(spark, path)
    while files.hasNext():
        status = files.next()
        parts = status.getPath().toString().removeprefix(root).split("/")
        if not any(part.startswith(("_", ".")) for part in parts):
            parquet = spark._jvm.org.apache.parquet.hadoop
            input_file = parquet.util.HadoopInputFile.fromStatus(status, fs.getConf())
            with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                fields = reader.getFileMetaData().getSchema().getFields()
            return [field.getName() for field in fields] + [
                p.split("=")[0] for p in parts[1:-1]
            ]
    return None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_scanned_files(scan_df: DataFrame) -> DataFrame:
    """List the `uri` of a scan's input files, including empty ones, from Spark's file index."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a table by file count, size and modification time to detect changes."""
    fs, hadoop_path = locate(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified_at}"


def replace_file(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staging file `draft` to `path`, overwriting any existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(*locate(spark, draft), hadoop.Path(path), options)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by `publish_json`."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file atomically. The file must not already exist."""
    fs, hadoop_path = locate(spark, path)
    _, temp_path = locate(spark, f"{path.rsplit('/', 1)[0]}/.draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise StudyError(
            f"Could not create {path}. Is another run writing to the same folder?"
        )
