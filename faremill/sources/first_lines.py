"""Read only the first line of each file, in parallel on the executors."""

from __future__ import annotations

import io

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Spark decompresses files with these extensions; Arrow either doesn't or uses different framing.
_HADOOP_CODECS = (".deflate", ".gzip", ".lz4", ".snappy", ".zstd")


def first_line(uri: Column | str) -> Column:
    """Return a file's text up to the first LF, or null if Arrow cannot open or decompress it."""

    def read_line(file_uri: str) -> str | None:
        if file_uri.endswith(_HADOOP_CODECS):
            return None
        try:
            file_system, path = FileSystem.from_uri(
                file_uri.replace("s3a://", "s3://", 1)
            )
            with io.BufferedReader(file_system.open_input_stream(path)) as stream:
                return stream.readline().removesuffix(b"\n").decode(errors="replace")
        except (OSError, pa.ArrowException):
            return None

    @arrow_udf("string")
    def read_first_line_udf(file_uris: pa.Array) -> pa.Array:
        return pa.array(map(read_line, file_uris.to_pylist()), pa.string())

    return read_first_line_udf(uri)
