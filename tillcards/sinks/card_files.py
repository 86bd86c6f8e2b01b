"""Export cards as individual HTML files in one directory, for static hosting.

Spark's writers cannot set file names, and its readers skip some names, so tasks use Arrow for
file I/O. The task functions are closures so that executors do not need this package installed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, octet_length, sha2, when
from pyspark.sql.types import StructType

from tillcards.functions import ColumnOrName, as_column
from tillcards.functions.messages import CARD_EXTENSION
from tillcards.sinks.filesystem import qualify_path, require_empty

# File name restrictions common to all file systems. Keys that violate them get a hashed name with
# a different extension, so it cannot collide with a regular name.
INVALID_FILENAME_PATTERN = r"[/\x00]"
MAX_NAME_BYTES = 255
HASHED_NAME_EXTENSION = ".htm"

HEADERS = {"Content-Type": "text/html; charset=utf-8"}
MAX_CONCURRENT_FILES = 8

Batches = Iterable[pa.RecordBatch]


def needs_hashed_name(card_key: ColumnOrName) -> Column:
    """Check whether `<key>.html` is an invalid file name."""
    key = as_column(card_key)
    too_long = octet_length(key) + len(CARD_EXTENSION) > MAX_NAME_BYTES
    return key.rlike(INVALID_FILENAME_PATTERN) | too_long


def stored_filename(card_key: ColumnOrName) -> Column:
    """Return `<key>.html`, or `<SHA-256 of the key>.htm` if `needs_hashed_name` is true."""
    hashed = concat(sha2(card_key, 256), lit(HASHED_NAME_EXTENSION))
    return when(needs_hashed_name(card_key), hashed).otherwise(
        concat(card_key, lit(CARD_EXTENSION))
    )


def export_card_files(cards: DataFrame, directory: str) -> None:
    """Write each card to its own file from the executors. A retried task overwrites its files.

    Args:
        cards: One row per `card_key`, with its `html`.
        directory: Must be empty or new, so that stale cards from earlier runs are not served.
    """
    filesystem, path = _open(
        cards.sparkSession, require_empty(cards.sparkSession, directory)
    )
    filesystem.create_dir(path)

    def write_file(name: str, html: str) -> str:
        with filesystem.open_output_stream(
            f"{path}/{name}", metadata=HEADERS
        ) as stream:
            stream.write(html.encode())
        return name

    def write_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
            for batch in batches:
                names = pool.map(write_file, *batch.to_pydict().values())
                yield pa.record_batch({"name": list(names)})

    documents = cards.select(stored_filename("card_key").alias("name"), "html")
    documents.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()


def with_card_files(
    df: DataFrame, directory: str, read_content: bool = False
) -> DataFrame:
    """Add `size_bytes` for the file named in `stored_as`, plus `html` if `read_content` is set.

    Both are null if the file does not exist. Tasks look up each file by path to avoid listing the
    whole directory.
    """
    filesystem, path = _open(df.sparkSession, directory)

    def get_size_and_content(name: str) -> tuple[int | None, str | None]:
        size = filesystem.get_file_info(f"{path}/{name}").size
        if size is None or not read_content:
            return size, None
        with filesystem.open_input_stream(f"{path}/{name}") as stream:
            return size, stream.read().decode()

    def add_file_columns(batches: Batches) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
            for batch in batches:
                sizes, contents = zip(
                    *pool.map(get_size_and_content, batch["stored_as"].to_pylist())
                )
                batch_with_sizes = batch.append_column(
                    "size_bytes", pa.array(sizes, pa.int64())
                )
                yield batch_with_sizes.append_column(
                    "html", pa.array(contents, pa.string())
                )

    schema = StructType(
        [*df.schema, *StructType.fromDDL("size_bytes bigint, html string")]
    )
    result = df.mapInArrow(add_file_columns, schema)
    return result if read_content else result.drop("html")


def _open(spark: SparkSession, directory: str) -> tuple[FileSystem, str]:
    # Arrow uses the `s3` scheme where Hadoop uses `s3a`.
    uri = re.sub("^s3a:", "s3:", qualify_path(spark, directory))
    return FileSystem.from_uri(quote(uri, safe=":/@"))
