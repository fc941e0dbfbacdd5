"""Tests for archive round trips and WARC and seekable zstd conformance, using synthetic pages."""

import io
import random
import re
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from tabulary.llm import jobs, jobs_sql, warc
from tabulary.llm.seekable import FrameReader, FrameWriter
from tests.llm.corpus import random_text, make_df
from tests.support import assert_same_rows, query_duckdb, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
FAKE_WARC_RECORD = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
ROWS = [(n, f"http://example.org/{n}", random_text(n, 100)) for n in range(10, 50)]
ROWS += [
    (1, None, None),
    (2, "http://example.org/é \r\nX: y", ""),
    (3, "u:3", random_text(0, 300_000)),
]
ROWS += [(page_id, f"u:{page_id}", FAKE_WARC_RECORD) for page_id in (4, 6, 6, None)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warc") / "an archive%")
    bundle_settings = warc.BundleSettings(frame_bytes=4_000, bundle_bytes=5_000)
    warc.write_archive(
        make_df(spark, PAGES_SCHEMA, ROWS), folder, bundling=bundle_settings
    )
    return folder


def test_frames_are_independent_and_indexed_in_seek_table():
    records = [random.Random(n).randbytes(30 * n + 1) for n in range(12)]
    buffer = io.BytesIO()
    writer = FrameWriter(buffer, frame_bytes=200, level=3)
    positions = [writer.append(record) for record in records]
    writer.finish()
    reader = FrameReader(buffer)
    data = buffer.getvalue()
    for record, (frame, offset) in reversed(list(zip(records, positions))):
        assert reader.read(frame)[offset:].startswith(record)
    assert struct.unpack("<IBI", data[-9:]) == (len(reader), 0, 0x8F92EAB1)
    assert 1 < len(reader) < len(records)
    for corrupt_data in (data[:-1], data[1:], b""):
        with pytest.raises(ValueError, match="seek table"):
            FrameReader(io.BytesIO(corrupt_data))


def test_pages_round_trip_and_revisits_reference_max_page_id(spark, archive):
    records_df = warc.read_archive(spark, archive)
    rows = {row.page_id: row for row in records_df.collect()}
    payloads = {row.record_id: row.payload for row in rows.values()}
    for page_id, _, html in ROWS:
        assert (
            payloads[rows[page_id].refers_to or rows[page_id].record_id]
            == (html or "").encode()
        )
    assert (rows[1].url, rows[2].url) == (
        "about:blank",
        "http://example.org/%C3%A9%20%0D%0AX:%20y",
    )

    payload_size = len(FAKE_WARC_RECORD.encode())
    resolved_df = (
        warc.resolve_revisits(records_df)
        .where("payload_bytes < 99")
        .drop("payload_digest")
    )
    assert collect_sorted_tuples(resolved_df) == [
        (None, payload_size, "revisit", 6),
        (1, 0, "revisit", 2),
        (2, 0, "response", None),
        (4, payload_size, "revisit", 6),
        *[(6, payload_size, "response", None)] * 2,
    ]


def test_standard_zstd_decompression_yields_valid_warc_records(archive):
    bundles = list(Path(archive, "bundles").iterdir())
    record_types = []
    for bundle in bundles:
        stream_reader = zstandard.ZstdDecompressor().stream_reader
        remaining = stream_reader(bundle.read_bytes(), read_across_frames=True).read()
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            content_length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            record_types.append(re.match(rb"WARC/1.1\r\nWARC-Type: (\w+)", header)[1])
            assert remaining[content_length : content_length + 4] == b"\r\n\r\n"
            remaining = remaining[content_length + 4 :]
    assert (
        record_types.count(b"warcinfo")
        == len(record_types) - len(ROWS)
        == len(bundles)
        > 3
    )


def test_record_lookup_reads_only_required_frames(spark, tmp_path):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [*ROWS[:6], (1, "u:1", "x"), (2, "u:2", "x")]
    ).coalesce(1)
    warc.write_archive(
        pages_df, str(tmp_path), 2, warc.BundleSettings(frame_bytes=2_000)
    )
    # Corrupt the first frame and add a partial file to simulate a failed task.
    (bundle,) = (tmp_path / "bundles").iterdir()
    bundle.write_bytes(bytes(40) + bundle.read_bytes()[40:])
    bundle.with_name("unfinished.warc.zst").write_bytes(b"half")
    page_ids_df = spark.sql("VALUES (1L), (15L), (99L) AS t(page_id)")
    result_df = warc.read_archive(spark, str(tmp_path), page_ids_df).select(
        "page_id", "payload"
    )
    assert collect_sorted_tuples(result_df) == [(1, b"x"), (15, ROWS[5][2].encode())]
    with pytest.raises(PythonException, match="ZstdError"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_empty_archive_round_trips(spark, tmp_path):
    warc.write_archive(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert (
        warc.resolve_revisits(warc.read_archive(spark, str(tmp_path))).collect() == []
    )


def test_archive_pages_job_matches_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, jobs_sql.RESPONSES_AND_REVISITS)
    assert_same_rows(jobs.archive_pages(spark, sample_dir), expected)
