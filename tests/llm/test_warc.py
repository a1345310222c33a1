"""Tests for the WARC data source and page archiving. All pages and corrupt files are synthetic."""

import gzip
import io
import random

import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from billsift.llm import queries
from billsift.llm.archiving import archive_pages, list_archived_pages
from billsift.llm.warc_format import CorruptArchive, encode_record, read_records
from billsift.llm.warc_source import FilteringWarcReader, WarcReader, register_warc
from tests.llm.support import make_prose, run_sql
from tests.support import assert_same_rows, table

RECORD_SCHEMA = "warc_type string, warc_target_uri string, page_id long, payload binary"
RECORD_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
RECORDS = [
    ("response", "https://example.org/é", 1, RECORD_LIKE_PAYLOAD),
    ("request", "https://example.org/b", 2, b""),
    ("response", None, 3, random.Random(0).randbytes(300_000)),
    (
        "metadata",
        "http://example.net/" + "long" * 1000,
        None,
        encode_record({}, b"nested"),
    ),
]


def encode_records(records):
    names = ("WARC-Type", "WARC-Target-URI", "Page-ID")
    return [
        encode_record(dict(zip(names, fields)), payload) for *fields, payload in records
    ]


def read(path, schema_ddl=RECORD_SCHEMA, filters=()):
    reader = FilteringWarcReader(str(path), StructType.fromDDL(schema_ddl), 1 << 20)
    assert not list(reader.pushFilters(list(filters)))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    register_warc(spark)
    writer = (
        table(spark, RECORDS, RECORD_SCHEMA)
        .coalesce(1)
        .write.format("warc")
        .mode("append")
    )
    writer.save(str(archive_dir), fileBytes=1000)
    return archive_dir


def test_records_round_trip(spark, archive):
    assert [file.name.partition(".")[2] for file in archive.iterdir()] == [
        "warc.gz"
    ] * 2
    assert_same_rows(
        spark.read.format("warc").schema(RECORD_SCHEMA).load(str(archive)), RECORDS
    )


@pytest.mark.parametrize(
    "condition",
    [
        "warc_type IN ('response', 'metadata') AND NOT startswith(warc_target_uri, 'https')",
        "page_id >= 2 AND warc_type != 'request' AND warc_target_uri IS NULL",
    ],
)
def test_header_filter_pushdown_preserves_sql_semantics(
    spark, archive, condition, capsys
):
    df = (
        spark.read.format("warc")
        .schema(RECORD_SCHEMA)
        .load(str(archive), pushDown=True)
    )
    df = df.where(condition)
    assert_same_rows(df, table(spark, RECORDS, RECORD_SCHEMA).where(condition))
    df.explain()
    assert " Filter " not in capsys.readouterr().out


def test_filters_on_same_dataframe_are_independent(spark, archive):
    records = spark.read.format("warc").schema(RECORD_SCHEMA).load(str(archive))
    assert_same_rows(
        records.where("page_id = 1").union(records.where("page_id = 2")), RECORDS[:2]
    )
    assert_same_rows(records, RECORDS)


@pytest.mark.usefixtures("spark")
def test_filtered_or_pruned_payloads_are_not_decompressed(tmp_path):
    members = list(map(bytearray, encode_records(RECORDS)))
    members[2][-5000:-4000] = bytes(1000)
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(members))
    assert read(tmp_path, filters=[datasource.IsNull(("page_id",))]) == RECORDS[3:]
    assert read(tmp_path, "page_id long") == [(1,), (2,), (3,), (None,)]
    with pytest.raises(CorruptArchive, match="damaged.warc.gz"):
        read(tmp_path)


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_third_party_archives(tmp_path, pack):
    records = map(gzip.decompress, encode_records(RECORDS))
    (tmp_path / "other.warc").write_bytes(b"".join(map(pack, records)))
    assert read(tmp_path) == RECORDS
    assert (
        read(tmp_path, filters=[datasource.EqualTo(("warc_type",), "metadata")])
        == RECORDS[3:]
    )


@pytest.mark.parametrize("unpack", [bytes, gzip.decompress])
def test_truncated_file_raises_even_when_payloads_are_skipped(unpack):
    with pytest.raises(CorruptArchive):
        list(read_records(io.BytesIO(unpack(encode_records(RECORDS)[2])[:-1000])))


def test_escapes_line_breaks_to_prevent_header_injection():
    record = encode_record({"WARC-Target-URI": "x\r\nWARC-Type: forged"}, b"")
    ((fields, _),) = read_records(io.BytesIO(record))
    assert fields == {
        "warc-target-uri": "x%0D%0AWARC-Type: forged",
        "content-length": "0",
    }


def test_small_files_share_a_partition_and_in_progress_files_are_ignored(tmp_path):
    for name, size in {
        "a.warc": 150,
        "b.warc": 60,
        "c.warc.gz": 40,
        "d.warc.gz.open": 5,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(str(tmp_path), StructType(), 100).partitions()
    names = [
        [path.rpartition("/")[2] for path in partition.paths]
        for partition in partitions
    ]
    assert names == [["a.warc"], ["b.warc", "c.warc.gz"]]


@pytest.mark.usefixtures("as_if_large")
def test_large_duplicate_payloads_become_revisit_records(spark, tmp_path):
    bodies = [make_prose("hot")] * 50 + [
        "é" * 50,
        "x" * 99,
        None,
        "",
        make_prose("long", 50_000),
    ] * 2
    rows = [
        (100 - n, f"https://example.org/{n}", body) for n, body in enumerate(bodies)
    ]
    rows += [
        rows[49],
        rows[0],
        (None, None, make_prose("hot")),
        (None, None, make_prose("no id")),
    ]
    pages = table(spark, rows, "page_id long, url string, html string")
    archive_pages(pages.selectExpr("*", "1 AS payload", "2 AS digest"), str(tmp_path))
    expected = run_sql(
        queries.load_sql_definition(queries.archived_pages), pages=pages.toArrow()
    )
    assert_same_rows(list_archived_pages(spark, str(tmp_path)), expected)
