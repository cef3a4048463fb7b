"""Read WARC records directly from WACZ-style ZIP packages without extracting them.

A package contains WARC files stored without ZIP compression, and CDXJ indexes that give the location
of each record. `read_index` converts the ZIP directories and indexes to a DataFrame of byte ranges, which
can be filtered, and `read_records` fetches only those ranges, in parallel across the cluster.
"""

import gzip
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from sitemill.llm.pieces import rows_to_chunks, iter_rows
from sitemill.llm.task_files import open_location
from sitemill.llm.zip_directory import DEFLATED, STORED, ZipMember, list_members
from sitemill.operators.joins import salted_lookup_join
from sitemill.plans.sizing import get_shuffle_partitions
from sitemill.plans.tasks import Columns, map_batches
from sitemill.plans.workspace import materialize

_INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
_READ_BYTES = 256 * 1024
_READ_RANGE_BYTES = 8 * 1024**2
_BLANK_LINE = b"\r\n\r\n"
_RAW_DEFLATE = -zlib.MAX_WBITS
_GZIP = 16 + zlib.MAX_WBITS


def read_index(packages: DataFrame) -> DataFrame:
    """Read the indexes of each `package` URI and return every record's `url`, `offset` and `length`.

    Offsets are relative to the package. Packages are deduplicated and nulls are skipped. A package that
    is corrupt, has no index or applies ZIP compression to its WARC files fails the job with an error naming it.
    """

    def iter_entries(package: str) -> Iterator[Columns]:
        with _open_package(package) as file:
            members = {basename(member.name): member for member in list_members(file)}
            indexes = [
                member
                for member in members.values()
                if member.name.endswith(_INDEX_SUFFIXES)
            ]
            if not indexes:
                raise ValueError("it has no index")
            for line in (
                line for index in indexes for line in _iter_lines(file, index)
            ):
                if line.strip() and not line.startswith(b"!"):
                    entry = json.loads(line.split(b" ", 2)[2])
                    archive = members[entry["filename"]]
                    offset = int(entry["offset"])
                    length = int(entry["length"])
                    if (
                        archive.method != STORED
                        or not 0 <= offset <= offset + length <= archive.size
                    ):
                        raise ValueError(
                            f"{archive.name} has no stored record at byte {offset}"
                        )
                    offset += archive.offset
                    yield {
                        "package": package,
                        "url": entry.get("url"),
                        "offset": offset,
                        "length": length,
                    }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return rows_to_chunks(
            entry
            for row in iter_rows(batches)
            for entry in iter_entries(row["package"])
        )

    package_uris = packages.select("package").dropna().distinct()
    package_uris = package_uris.repartition(
        get_shuffle_partitions(packages.sparkSession), "package"
    )
    return map_batches(
        package_uris,
        read_partition,
        "package string, url string, offset bigint, length bigint",
    )


def read_records(entries: DataFrame) -> DataFrame:
    """Read the WARC records referenced by rows from `read_index`. Records are never truncated.

    The output columns are `package`, `offset`, `record_id`, `record_type`, `url`, `refers_to`, `headers`
    (keyed by lowercase name) and `payload` (the record's content block without any HTTP headers).
    """

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for package, ranges in groupby(iter_rows(batches), itemgetter("package")):
            with _open_package(package) as file:
                for entry in ranges:
                    headers, payload = _parse_record(
                        file.read_at(entry["length"], entry["offset"])
                    )
                    yield {
                        "package": package,
                        "offset": entry["offset"],
                        "headers": headers,
                        "payload": payload,
                    }

    ranges = entries.select("package", "offset", "length")
    ranges = ranges.repartition(
        get_shuffle_partitions(entries.sparkSession),
        "package",
        expr(f"offset DIV {_READ_RANGE_BYTES}"),
    )
    schema = (
        "package string, offset bigint, headers map<string, string>, payload binary"
    )
    parsed = map_batches(
        ranges.sortWithinPartitions("package", "offset"),
        lambda batches: rows_to_chunks(iter_records(batches)),
        schema,
    )
    return parsed.selectExpr(
        "package",
        "offset",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-target-uri'] AS url",
        "headers['warc-refers-to'] AS refers_to",
        "headers",
        "payload",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an `original` struct: the referenced row for a revisit (null if missing), otherwise the row itself.

    `records` must have `record_id`, `record_type` and `refers_to`. Drop payloads first unless they are needed.
    """
    rows = materialize(
        records.select(
            "record_id", "record_type", "refers_to", struct("*").alias("row")
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = rows.filter(~is_revisit)
    originals = (
        non_revisits.selectExpr("record_id AS refers_to", "row AS original")
        .dropna()
        .dropDuplicates(["refers_to"])
    )
    revisits = salted_lookup_join(
        rows.filter(is_revisit), originals, ["refers_to"], ["record_id"], "left"
    )
    resolved = revisits.select("row", "original").union(
        non_revisits.select("row", "row")
    )
    return resolved.select(
        col("row").withField("original", col("original")).alias("row")
    ).select("row.*")


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = open_location(package)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (
            ValueError,
            LookupError,
            EOFError,
            gzip.BadGzipFile,
            zlib.error,
        ) as error:
            raise ValueError(f"{package} can't be read: {error}") from error


def _iter_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    end = member.offset + member.size
    chunks = (
        file.read_at(min(_READ_BYTES, end - offset), offset)
        for offset in range(member.offset, end, _READ_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, _RAW_DEFLATE)
    elif member.method != STORED:
        raise ValueError(f"{member.name} has the unknown compression {member.method}")
    partial_line = b""
    for chunk in (
        _decompress_chunks(chunks, _GZIP) if member.name.endswith(".gz") else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _decompress_chunks(chunks: Iterator[bytes], wbits: int) -> Iterator[bytes]:
    """Incrementally decompress one or more concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise ValueError("an index is cut off")


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    if record.startswith(b"\x1f\x8b"):
        record = gzip.decompress(record)
    raw_headers, _, body = record.partition(_BLANK_LINE)
    unfolded = raw_headers.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    version, *fields = unfolded.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (field.partition(":") for field in fields)
    }
    if not version.startswith("WARC/") or len(body) < int(headers["content-length"]):
        raise ValueError("an index entry points to no whole record")
    block = body[: int(headers["content-length"])]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(_BLANK_LINE)[2] if is_http else block
