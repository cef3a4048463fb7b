"""Write pages as WARC 1.1 records to ZIP packages that `warc_reader` can read by byte range."""

import gzip
import json
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import uuid4
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    md5,
    nullif,
    regexp_replace,
    sha2,
    struct,
    substring_index,
)

from sitemill.llm.pieces import iter_chunks, iter_rows
from sitemill.llm.task_files import open_location, resolve_task_uri
from sitemill.operators.joins import salted_lookup_join
from sitemill.plans.sizing import broadcast_if_small
from sitemill.plans.tasks import Columns, map_batches
from sitemill.plans.workspace import materialize, releases_working_tables

_ARCHIVE, _INDEX = "data.warc.gz", "index.cdxj"
_MAX_RECORDS = 200_000
_COMPRESSION_LEVEL = 3
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@releases_working_tables
def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    revisit_bytes: int = 1_000,
    package_bytes: int = 1024**3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html`; return each `package` and its `records` count.

    Identical payloads of at least `revisit_bytes` are deduplicated: the row with the largest `page_id` is
    written as a response and the others as revisits of it. Each task writes uniquely named packages of about
    `package_bytes`. Only packages listed in `folder/manifest`, which is committed last, are part of the
    output, so failed or retried tasks are safe. `find_orphaned_packages` lists the files they leave behind.

    Null `html` becomes an empty payload, and payloads are never truncated. A missing URL becomes
    `about:blank`, and characters that are invalid in a header are percent-encoded. Null IDs sort lowest,
    and ties are broken by a hash. Duplicate rows produce identical records, other columns are ignored,
    and empty input produces no packages.
    """
    spark, captured_at = pages.sparkSession, (captured_at or datetime.now()).astimezone(
        timezone.utc
    )
    destination = resolve_task_uri(spark, f"{folder}/packages")
    payload = coalesce("html", lit("")).cast("binary")
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    records = pages.select(
        "page_id", url.cast("binary").alias("url"), payload.alias("payload")
    )
    records = records.withColumn("digest", sha2("payload", 256)).withColumn(
        "record_id", _record_id()
    )
    revisits = broadcast_if_small(
        _find_revisits(records.filter(F.length("payload") >= revisit_bytes))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = iter_rows(iter_chunks(batches, "payload"))
        for first_row in rows:
            package = f"{destination}/{uuid4().hex}.zip"
            record_count = _write_package(
                package, chain([first_row], rows), package_bytes, captured_at
            )
            yield {"package": [package], "records": [record_count]}

    records = records.drop("digest").join(revisits, "record_id", "left")
    manifest = map_batches(records, write_partition, "package string, records bigint")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def find_orphaned_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each `package` in a fully written `folder` that is not in the manifest and is safe to delete."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    manifest = spark.read.schema("package string").parquet(f"{folder}/manifest")
    same_name = substring_index("path", "/", -1) == substring_index("package", "/", -1)
    return files.join(manifest, same_name, "left_anti").selectExpr("path AS package")


def _record_id() -> Column:
    """Derive a deterministic UUID from the record, so that it is stable across task retries."""
    hex_digest = md5(concat_ws(" ", "digest", F.hex("url"), "page_id"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(records: DataFrame) -> DataFrame:
    """Return the `record_id` and `original` of each revisit, without shuffling payloads."""
    records = materialize(records.drop("payload"))
    originals = records.groupBy("digest").agg(
        F.max(struct("page_id", "record_id", "url")).alias("original")
    )
    duplicates = salted_lookup_join(
        records, originals, ["digest"], ["record_id"]
    ).filter("record_id != original.record_id")
    return materialize(duplicates.select("record_id", "original").distinct())


def _write_package(
    package: str, rows: Iterator[dict], package_bytes: int, captured_at: datetime
) -> int:
    """Write rows until the package reaches its size or record limit, and return the number written."""
    file_system, path = open_location(package)
    file_system.create_dir(path.rpartition("/")[0])
    index, offset = [], 0
    index_timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    with file_system.open_output_stream(path) as file, ZipFile(file, "w") as zip_file:
        with zip_file.open(f"archive/{_ARCHIVE}", "w", force_zip64=True) as archive:
            for row in rows:
                length = archive.write(
                    gzip.compress(_record(row, warc_date), _COMPRESSION_LEVEL, mtime=0)
                )
                url = _quote_url(row["url"])
                entry = {
                    "url": url,
                    "filename": _ARCHIVE,
                    "offset": offset,
                    "length": length,
                }
                index.append(
                    f"{_surt_key(url)} {index_timestamp} {json.dumps(entry)}\n"
                )
                offset += length
                if offset >= package_bytes or len(index) >= _MAX_RECORDS:
                    break
        zip_file.writestr(f"indexes/{_INDEX}", "".join(sorted(index)))
    return len(index)


def _record(row: dict, warc_date: str) -> bytes:
    payload = row["payload"]
    original = row["original"]
    block = _HTTP_HEADER % len(payload) + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _quote_url(row["url"]),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{b32encode(sha1(payload).digest()).decode()}",
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and original["record_id"],
        "WARC-Refers-To-Target-URI": original and _quote_url(original["url"]),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    raw_headers = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (raw_headers.encode(), block)


def _quote_url(url: bytes) -> str:
    return quote(url, safe=punctuation)


def _surt_key(url: str) -> str:
    """Return the SURT key used to sort the index: `https://a.example/b` becomes `example,a)/b`."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{quote(','.join(reversed(host.split('.'))), safe=',:%')})/{path}"
