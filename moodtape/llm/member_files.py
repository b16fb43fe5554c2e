"""Multi-member gzip files that tasks write sequentially and read by byte range.

Spark doesn't support range reads, so tasks access these files through PyArrow filesystems (a shared
mount, HDFS, S3 or GCS), using the credentials in the executor environment.
"""

import gzip
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from moodtape.errors import StudyError
from moodtape.sources import filesystem

_COMPRESSION_LEVEL = 3
_SUPPORTED_SCHEMES = ("abfs", "abfss", "file", "gs", "hdfs", "s3", "s3a")


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return a folder's qualified URI for use in tasks. Raise if only Hadoop can open it."""
    uri = filesystem.qualified_uri(spark, folder)
    if uri.split(":")[0] not in _SUPPORTED_SCHEMES:
        raise StudyError(
            f"Archives need range reads, which {uri} lacks. Use one of {_SUPPORTED_SCHEMES}."
        )
    return uri


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class MemberWriter(AbstractContextManager):
    """Appends gzip members to new files in a folder, rolling over at about `file_bytes`.

    File names are unique, so a retried or speculative task never touches another attempt's file.
    Readers use only the file names that Spark committed.
    """

    def __init__(self, uri: str, suffix: str, file_bytes: int = 1 << 30) -> None:
        self._system, self._folder = _open_folder(uri)
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._name, self._stream = "", None

    def write(self, content: bytes) -> dict:
        """Append a gzip member and return its `file`, `offset` and `length`."""
        if self._stream is not None and self._stream.tell() >= self._file_bytes:
            self.__exit__()
        if self._stream is None:
            self._name = uuid.uuid4().hex + self._suffix
            self._system.create_dir(self._folder)
            path = f"{self._folder}/{self._name}"
            self._stream = self._system.open_output_stream(path, compression=None)
        offset = self._stream.tell()
        length = self._stream.write(gzip.compress(content, _COMPRESSION_LEVEL, mtime=0))
        return {"file": self._name, "offset": offset, "length": length}

    def __exit__(self, *_: object) -> None:
        if self._stream is not None:
            self._stream.close()
            self._stream = None


def publish(files: DataFrame, staging_uri: str, target_uri: str) -> None:
    """Move each listed `file` from staging to target on the executors. Retries skip moved files."""

    def move_files(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (arrow_fs, staging_dir), (_, target_dir) = _open_folder(
            staging_uri
        ), _open_folder(target_uri)
        for batch in record_batches:
            arrow_fs.create_dir(target_dir)
            for name in batch["file"].to_pylist():
                if not arrow_fs.get_file_info(f"{target_dir}/{name}").is_file:
                    arrow_fs.move(f"{staging_dir}/{name}", f"{target_dir}/{name}")
            yield batch

    files.distinct().mapInArrow(move_files, files.schema).write.format("noop").mode(
        "append"
    ).save()


class MemberReader(AbstractContextManager):
    """Reads gzip members from the files in a folder, keeping the most recently used file open."""

    def __init__(self, uri: str) -> None:
        self._system, self._folder = _open_folder(uri)
        self._name, self._stream = "", None

    def read(self, file: str, offset: int, length: int) -> bytes:
        """Read and decompress the member at the given byte range, verifying its checksum."""
        if file != self._name:
            self.__exit__()
            self._name, self._stream = file, self._system.open_input_file(
                f"{self._folder}/{file}"
            )
        return gzip.decompress(self._stream.read_at(length, offset))

    def __exit__(self, *_: object) -> None:
        if self._stream is not None:
            self._stream.close()
