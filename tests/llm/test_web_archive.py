"""Tests for writing and reading WARC files. All pages and corrupt files are synthetic."""

import gzip
import io
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import datasource

from postlens.llm import queries, warc_records
from postlens.llm.warc_source import WarcReader, WarcWriter
from postlens.llm.web_archive import archive_pages, read_warc
from tests.llm.samples import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_matches_sql, sort_nulls_first, get_physical_plan, rows

CHUNKED_RESPONSE = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n1\r\nd\r\n0\r\n\r\n"


def make_warc_record(record_type: str, block: bytes, *extra_headers: str) -> bytes:
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        *extra_headers,
        f"content-length:{len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


RECORDS = [
    make_warc_record(
        "warcinfo", b"software: test", "Note: folded", "\tline", "Note: again"
    ),
    make_warc_record(
        "response",
        CHUNKED_RESPONSE,
        "WARC-Target-URI: http://a.test",
        "Content-Type: application/http",
    ),
    make_warc_record(
        "resource", b"WARC/1.0\r\n\r\n" * 9000, "WARC-Target-URI: http://b.test/"
    ),
    make_warc_record("metadata", b""),
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "one member": gzip.compress(b"".join(RECORDS)),
    "a member each": b"".join(map(gzip.compress, RECORDS)),
    "stated lengths": b"".join(
        warc_records.gzip_member(record, 1) for record in RECORDS
    ),
}


def make_pages_df(spark, pages):
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    return with_clashing_columns(df)


def read_partitions_without_spark(
    path, *filters, partition_bytes: int = 2**20
) -> list[list[dict]]:
    """Return the rows of each partition by calling ``WarcReader`` directly, without Spark."""
    reader = WarcReader(
        str(path), payloads=True, pushdown=True, partition_bytes=partition_bytes
    )
    assert not reader.pushFilters(list(filters))
    partition_batches = map(reader.read, reader.partitions())
    return [
        [row for batch in batches for row in batch.to_pylist()]
        for batches in partition_batches
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_every_layout_with_and_without_filters(tmp_path, layout):
    (tmp_path / "a.warc").write_bytes(LAYOUTS[layout])
    ((info, response, resource, metadata),) = read_partitions_without_spark(
        tmp_path / "a.warc"
    )
    assert info["headers"][1] == ("note", "folded line, again")
    assert (response["http_status"], response["payload"]) == (404, b"abcd")
    assert (len(resource["payload"]), metadata["payload"]) == (108_000, b"")
    type_filter = datasource.In(("record_type",), ("response", "metadata"))
    assert read_partitions_without_spark(tmp_path, type_filter) == [
        [response, metadata]
    ]


@pytest.mark.parametrize("kind", ["resource", "request"])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_file_raises_even_if_record_is_filtered_out(tmp_path, layout, kind):
    (tmp_path / "a.warc").write_bytes(LAYOUTS[layout][:-150])
    with pytest.raises(warc_records.WarcError, match="a.warc.*cut off"):
        read_partitions_without_spark(
            tmp_path, datasource.EqualTo(("record_type",), kind)
        )


def test_skipped_payload_is_not_decompressed():
    payload = b"".join(sha256(bytes(n)).digest() for n in range(3000))
    corrupt_member = bytearray(
        warc_records.gzip_member(make_warc_record("resource", payload), 1)
    )
    corrupt_member[-100] ^= 0xFF
    file = io.BytesIO(corrupt_member + LAYOUTS["stated lengths"])
    assert len(list(warc_records.read_records(file))) == 5
    with pytest.raises(Exception, match="incorrect data check"):
        [record.read_block() for record in warc_records.read_records(file)]


def test_small_files_share_a_partition_and_hidden_files_are_ignored(tmp_path):
    for name in ["a.warc", "b.warc", "c.warc.gz", "_d.warc", "notes.txt"]:
        (tmp_path / name).write_bytes(RECORDS[0])
    (tmp_path / "large.warc").write_bytes(LAYOUTS["plain"])
    assert list(
        map(len, read_partitions_without_spark(tmp_path, partition_bytes=100_000))
    ) == [4, 2, 1]


@pytest.mark.parametrize(
    ("cores", "n_files"), [(1, [12]), (4, [3] * 4), (50, [1] * 12)]
)
def test_small_files_are_distributed_evenly_across_partitions(tmp_path, cores, n_files):
    for index in range(12):
        (tmp_path / f"{index}.warc").write_bytes(RECORDS[0])
    reader = WarcReader(
        str(tmp_path), True, True, partition_bytes=2**27, min_partitions=cores
    )
    assert [len(partition.value) for partition in reader.partitions()] == n_files


def test_retried_task_commits_records_once_and_rolls_files_by_size(tmp_path):
    headers = pa.array(
        [{"WARC-Type": "resource"}] * 3, pa.map_(pa.string(), pa.string())
    )
    batch = pa.record_batch({"headers": headers, "block": [b"a", b"b", None]})
    writer = WarcWriter(str(tmp_path), file_bytes=1, level=1)
    _, commit_message = (writer.write(iter([batch])) for _ in range(2))
    assert read_partitions_without_spark(tmp_path) == [[]]
    writer.commit([commit_message])
    (records,) = read_partitions_without_spark(tmp_path)
    assert sorted(row["payload"] for row in records) == [b"", b"a", b"b"]
    assert len({row["file"] for row in records}) == 3


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"])
    unfiltered_df = read_warc(spark, str(tmp_path), payloads=False)
    for condition in [
        "record_type = 'response'",
        "target_uri NOT LIKE 'http://a%' AND content_length > 14",
        "NOT target_uri <=> 'http://b.test/' AND record_type NOT IN ('metadata', 'request')",
        "target_uri IS NULL AND headers['note'] LIKE 'folded%'",
    ]:
        pushdown_df = read_warc(spark, str(tmp_path), condition)
        assert "PushedFilters: [" in get_physical_plan(
            pushdown_df
        ) and "PushedFilters: []" not in get_physical_plan(pushdown_df)
        assert rows(pushdown_df.select("offset")) == rows(
            unfiltered_df.filter(condition).select("offset")
        )
    assert rows(unfiltered_df.select("payload")) == [(None,)] * 4


def test_round_trip_preserves_pages_and_revisits_reference_original_response(
    spark, tmp_path
):
    pages = [(n, f"http://a.test/{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    pages += [
        (n, "http://a.test/\r\nWARC-Type: forged", "é" * 50) for n in (52, 50, 51, None)
    ]
    pages += [(60, None, "x" * 99), (61, None, "x" * 99), (61, None, "x" * 99)]
    output_dir = tmp_path / "with space%20"
    archive_pages(make_pages_df(spark, pages), str(output_dir), "2024-05-01T00:00:00Z")
    assert all(
        gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1")
        for f in output_dir.iterdir()
    )

    records = read_warc(spark, str(output_dir)).collect()
    payloads = {row.record_id: bytes(row.payload) for row in records}
    actual = [
        (r.headers.get("page-id"), payloads[r.refers_to or r.record_id])
        for r in records
    ]
    expected = [
        (n if n is None else str(n), (html or "").encode()) for n, _, html in pages
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(expected)
    revisits = [row.headers for row in records if row.record_type != "response"]
    links = sorted(
        (headers["page-id"], headers["refers-to-page-id"]) for headers in revisits
    )
    assert links == [("51", "50"), ("52", "50")]


@pytest.mark.parametrize("n_pages", [0, 90])
def test_round_trip_of_duplicate_pages_matches_reference_sql(spark, tmp_path, n_pages):
    pages = [
        (n, None, [None, "same " * 40, f"own {n} " * 30][n % 3]) for n in range(n_pages)
    ]
    make_pages_df(spark, pages).select("page_id", "url", "html").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result_df = queries.warc_round_trip(spark, str(tmp_path))
    assert_matches_sql(result_df, queries.ARCHIVED_PAGES_SQL, str(tmp_path))


def test_round_trip_of_pages_table_matches_reference_sql(spark, small_data):
    result_df = queries.warc_round_trip(spark, small_data)
    assert_matches_sql(result_df, queries.ARCHIVED_PAGES_SQL, small_data)
