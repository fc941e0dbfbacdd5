"""Read and write WARC 1.1 archives as seekable Zstandard bundles, indexed for random access.

An archive is a directory containing `bundles/*.warc.zst` and the Parquet table `index`, which maps
each record id to its bundle, frame and offset within that frame. Every task attempt writes bundles
under unique names, and Spark commits only one attempt's index rows, so orphaned files from a lost
executor are never read. The directory must be accessible to both Spark and PyArrow.
"""

import base64
import datetime as dt
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabulary.llm import arrays
from tabulary.llm.seekable import FrameReader, FrameWriter
from tabulary.llm.tables import sanitize_text, semi_join, anti_join
from tabulary.operators.joins import null_safe_join
from tabulary.scratch import stage
from tabulary.sources.files import HadoopDirectory

Batches = Iterator[pa.RecordBatch]

# Version line, record terminator and identical-payload revisit profile from the WARC standard.
_WARC_VERSION = "WARC/1.1"
_DOUBLE_CRLF = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_INDEX_BATCH_ROWS = 10_000
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class BundleSettings:
    """Settings for writing records to bundles.

    Attributes:
        frame_bytes: Uncompressed bytes per frame, which determines the cost of fetching one record.
        bundle_bytes: Compressed size at which a task rolls over to a new bundle.
        level: Zstandard compression level.
        captured_at: UTC capture time used for all records, since pages have no timestamp.
    """

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 1 << 30
    level: int = 3
    captured_at: dt.datetime = dt.datetime(1970, 1, 1)


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    bundling: BundleSettings = BundleSettings(),
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to a directory with no existing archive.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response and the others as revisits that refer to it. Duplicates are detected
    by digest; payloads are shuffled only if there are too many revisits to broadcast, and are never
    partitioned by content.

    A null html becomes an empty payload, a null url becomes `about:blank`, and a null id ranks
    lowest. Characters that are invalid in a URI are percent-encoded. Duplicate rows are all
    written, with the same record id.
    """
    spark = pages.sparkSession
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    captures = captures.withColumn("record_id", _record_id("page_id", "url", "content"))

    digests = captures.where(
        F.octet_length("payload") >= min_revisit_bytes
    ).withColumns(
        {"size": F.octet_length("payload"), "sha1": F.unhex(F.sha1("payload"))}
    )
    digests = stage(digests.drop("payload"), "digests")
    originals = digests.groupBy("content").agg(
        F.max(F.struct("page_id", "record_id", "url")).alias("original"),
        F.count("*").alias("rows"),
    )
    revisits = null_safe_join(
        digests, originals.where("rows > 1").drop("rows"), ["content"], "inner"
    )
    revisits = stage(revisits.where("record_id != original.record_id"), "revisits")
    records = anti_join(captures, revisits.select("record_id")).unionByName(
        revisits, allowMissingColumns=True
    )

    bundles_uri = HadoopDirectory(spark, f"{archive_dir}/bundles").uri()
    index = records.drop("content").mapInArrow(
        lambda batches: _write_bundles(batches, bundles_uri, bundling),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index.write.parquet(f"{archive_dir}/index", compression="zstd")


def read_archive(
    spark: SparkSession, archive_dir: str, keys: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, optionally filtered by the `record_id` or `page_id` in `keys`.

    Only frames containing matching records are read. Returns `record_id`, `page_id`, `record_type`,
    `url`, `refers_to` (a record id), `payload_digest` (base32 SHA-1) and `payload`, which is null
    for revisits. The job fails if a record doesn't match its digest or its index entry.
    """
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )
    if keys is not None:
        index = semi_join(index, keys)
    locations = F.collect_list(F.struct("record_id", "offset", "length")).alias(
        "places"
    )
    # Index rows are tiny but expand to full records, so AQE must not coalesce the partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bundles_uri = HadoopDirectory(spark, f"{archive_dir}/bundles").uri()
    return (
        index.repartition(num_partitions, "bundle", "frame")
        .groupBy("bundle", "frame")
        .agg(locations)
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(
            lambda batches: _read_frames(batches, bundles_uri),
            from_arrow_schema(_RECORD_SCHEMA),
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the payload size, payload digest and original page for each `read_archive` record.

    Revisits take all three from the response they refer to, or get nulls if it is missing.
    """
    payload_size = F.octet_length("payload").cast("long")
    records = stage(
        records.withColumn("payload_bytes", payload_size).drop("payload", "url"),
        "records",
    )
    payload_info = F.struct("page_id", "payload_bytes", "payload_digest")
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where(~is_revisit).withColumn("full", payload_info)
    originals = responses.select(
        F.col("record_id").alias("refers_to"), "full"
    ).distinct()
    revisits = null_safe_join(records.where(is_revisit), originals, ["refers_to"])
    return responses.unionByName(revisits).select(
        "page_id",
        "full.payload_bytes",
        "full.payload_digest",
        "record_type",
        F.when(is_revisit, F.col("full.page_id")).alias("refers_to"),
    )


def _record_id(*cols: str) -> Column:
    """Build a name-based UUID from `cols`, so record ids are deterministic across task attempts."""
    hex_digest = F.md5(F.to_json(F.struct(*cols)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})", "urn:uuid:$1-$2-3$3-8$4-"
    )


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path of a Hadoop URI, adding the percent-encoding PyArrow needs."""
    scheme = urlsplit(uri).scheme
    return fs.FileSystem.from_uri(scheme + quote(uri[len(scheme) :], safe="/:@"))


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _write_bundles(
    batches: Batches, bundles_uri: str, bundling: BundleSettings
) -> Batches:
    """Write a task's records to bundles, rolling over by size, and yield their index rows."""
    file_system, path = _resolve_file_system(bundles_uri)
    date = bundling.captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = _iter_rows(arrays.split_batches(batches, "payload"))
    for first_row in rows:
        filename, entries = f"{uuid.uuid4()}.warc.zst", []
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{filename}", compression=None
        ) as sink:
            writer = FrameWriter(sink, bundling.frame_bytes, bundling.level)
            writer.append(_build_warcinfo_record(filename, date))
            for row in chain([first_row], rows):
                if len(entries) == _INDEX_BATCH_ROWS:
                    yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)
                    entries = []
                record = _build_capture_record(row, date)
                location = filename, *writer.append(record), len(record)
                entries.append((row["record_id"], row["page_id"], *location))
                if writer.compressed_bytes >= bundling.bundle_bytes:
                    break
            writer.finish()
        yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)


def _read_frames(batches: Batches, bundles_uri: str) -> Batches:
    file_system, path = _resolve_file_system(bundles_uri)
    for filename, frames in groupby(_iter_rows(batches), itemgetter("bundle")):
        with file_system.open_input_file(f"{path}/{filename}") as source:
            reader = FrameReader(source)
            for frame in frames:
                content = reader.read(frame["frame"])
                records = [
                    _parse_record(content, **location) for location in frame["places"]
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    headers = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return (
        "\r\n".join([_WARC_VERSION, *lines]).encode()
        + _DOUBLE_CRLF
        + block
        + _DOUBLE_CRLF
    )


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tabulary\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_capture_record(row: dict, date: str) -> bytes:
    original = row["original"]
    payload = row["payload"] or b""
    sha1 = row["sha1"] if original else hashlib.sha1(payload).digest()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"], _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "WARC-Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_SAFE_CHARS),
            "WARC-Refers-To-Date": date,
        }
    size = row["size"] if original else len(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    return _serialize_record(headers, http_header.encode() + _DOUBLE_CRLF + payload)


def _parse_record(frame: bytes, record_id: str, offset: int, length: int) -> dict:
    raw_header, _, body = frame[offset : offset + length].partition(_DOUBLE_CRLF)
    version, *lines = raw_header.decode().split("\r\n")
    headers = {
        name: value for name, _, value in (line.partition(": ") for line in lines)
    }
    if version != _WARC_VERSION or headers.get("WARC-Record-ID") != f"<{record_id}>":
        raise ValueError(f"Record {record_id} is not where the index puts it")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if headers["WARC-Type"] == "response":
        payload = body[: int(headers["Content-Length"])].partition(_DOUBLE_CRLF)[2]
        if base64.b32decode(digest) != hashlib.sha1(payload).digest():
            raise ValueError(
                f"The payload of record {record_id} doesn't match its digest"
            )
    return {
        "record_id": record_id,
        "page_id": int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
        "record_type": headers["WARC-Type"],
        "url": headers["WARC-Target-URI"],
        "refers_to": headers.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": digest,
        "payload": payload,
    }
