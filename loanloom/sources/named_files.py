"""A sink for text files with caller-specified names, which Spark's built-in writers do not allow.

Each task streams a file to a hidden temporary path and commits it atomically by renaming. Existing
files are never overwritten, so writes are idempotent: task retries and speculative execution are
safe, as is restarting a job after users have begun editing the files.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    make_valid_utf8,
    replace,
    sha2,
    url_encode,
    when,
)

from loanloom.sources.files import Folder

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3"}
_MAX_NAME_LENGTH = 200


def write_named_files(lines_df: DataFrame, output_dir: str) -> int:
    """Write each ``path``'s ``line`` values under ``output_dir``; return the number of new files.

    Lines are ordered by ``line_no`` and terminated with a line feed. Null lines are skipped, so a
    single null line produces an empty file. Executors write through Arrow's file system API.
    """
    scheme, authority, root = Folder(lines_df.sparkSession, output_dir).location()
    filesystem_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"

    def write_if_absent(
        filesystem: fs.FileSystem, path: str, lines: Iterable[str | None]
    ) -> bool:
        def exists() -> bool:
            return filesystem.get_file_info(path).type != fs.FileType.NotFound

        if exists():
            return False
        parent = path.rpartition("/")[0]
        temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(parent)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            stream.writelines(
                f"{line}\n".encode() for line in lines if line is not None
            )
        if exists():
            filesystem.delete_file(temp_path)
            return False
        filesystem.move(temp_path, path)
        return True

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, base_path), files_written = (
            fs.FileSystem.from_uri(filesystem_uri),
            0,
        )
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, file_rows in groupby(rows, itemgetter(0)):
            if {"", ".", ".."} & set((path or "").split("/")):
                raise ValueError(f"{path!r} names no file below the folder")
            files_written += write_if_absent(
                filesystem,
                f"{base_path.rstrip('/')}{root}/{path}",
                map(itemgetter(1), file_rows),
            )
        yield pa.record_batch({"files": [files_written]})

    sorted_df = lines_df.repartition("path").sortWithinPartitions("path", "line_no")
    counts_df = sorted_df.select("path", make_valid_utf8("line")).mapInArrow(
        write_partition, "files long"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def encode_folder_name(text: Column) -> Column:
    """Encode text as a single directory name, percent-encoding it unless it is already safe."""
    is_safe = text.rlike(r"\A[A-Za-z0-9]([A-Za-z0-9 _-]*[A-Za-z0-9])?\z")
    encoded = url_encode(text)
    # These characters could hide the directory from readers, allow path traversal or act as globs.
    for char in "._*":
        encoded = replace(encoded, lit(char), lit(f"%{ord(char):02X}"))
    name = when(is_safe, text).when(text == "", "%").otherwise(encoded)
    truncated = concat(left(name, lit(100)), lit("~"), sha2(text, 256))
    return when(length(name) <= _MAX_NAME_LENGTH, name).otherwise(truncated)
