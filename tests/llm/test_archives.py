"""Tests for ARC to WARC conversion. All captures, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import uuid
import zlib

import pytest
from pyspark.sql import functions as F

from stayrisk import limits
from stayrisk.llm.archives import (
    REVISIT_PROFILE,
    convert_arc_files,
    read_arc,
    read_warc,
    write_warc,
)
from tests.llm.samples import count_row_values, make_df

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
SHARED, SMALL = bytes(range(100)), b"s" * 99
ADVERSARIAL_PAYLOAD = b"\nhttp://fake.example/ 1.2.3.4 19990101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n\xff\0"


def make_arc_record(
    version: int,
    url: str,
    block: bytes,
    date: str = "19990102030405",
    length: int | None = None,
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    header = f"{url} 192.0.2.7 {date} text/plain{v2_fields} {len(block) if length is None else length}\n"
    return header.encode("latin-1") + block + b"\n"


def make_version_block(version: int) -> bytes:
    return make_arc_record(
        version,
        "filedesc://old.arc",
        f"{version} 0 Test\nURL IP-address ... Archive-length\n".encode(),
    )


@pytest.fixture(scope="module")
def arc_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("arc")
    v1_records = [
        make_version_block(1),
        make_arc_record(
            1, "http://a.example/later", HTTP_HEADER + SHARED, "20000101000000"
        ),
        make_arc_record(
            1,
            "http://a.example/with space\xe9",
            HTTP_HEADER + ADVERSARIAL_PAYLOAD,
            "199901020304",
        ),
        make_arc_record(1, "http://a.example/small", HTTP_HEADER + SMALL),
        make_arc_record(1, "dns:a.example", SHARED),
    ]
    v2_records = [
        make_version_block(2),
        make_arc_record(2, "http://b.example/first", HTTP_HEADER + SHARED),
        make_arc_record(2, "http://b.example/tied", b"HTTP/1.0 200 OK\n\n" + SHARED),
        make_arc_record(2, "http://b.example/small", HTTP_HEADER + SMALL),
        make_arc_record(2, "http://b.example/empty", HTTP_HEADER),
        make_arc_record(2, "http://b.example/long", HTTP_HEADER + b"long " * 4_000_000),
    ]
    (input_dir / "one.arc").write_bytes(b"".join(v1_records))
    (input_dir / "two.arc.gz").write_bytes(
        b"".join(gzip.compress(record, 1) for record in v2_records)
    )
    return str(input_dir)


@pytest.mark.parametrize("small_rows", [limits.SMALL_TABLE_ROWS, 0])
def test_converts_arc_v1_and_v2_to_equivalent_warc_records(
    spark, arc_dir, tmp_path, monkeypatch, small_rows
):
    monkeypatch.setattr(limits, "SMALL_TABLE_ROWS", small_rows)
    records = convert_arc_files(spark, arc_dir, str(tmp_path / "warc")).collect()
    by_url = {row.target_uri: row for row in records if row.target_uri}
    assert [row.record_type for row in records].count("warcinfo") == 2 and not any(
        row.fault for row in records
    )
    assert {url: (row.record_type, row.payload) for url, row in by_url.items()} == {
        "http://a.example/later": ("revisit", b""),
        "http://a.example/with%20space%E9": ("response", ADVERSARIAL_PAYLOAD),
        "http://a.example/small": ("response", SMALL),
        "dns:a.example": ("resource", SHARED),
        "http://b.example/first": ("response", SHARED),
        "http://b.example/tied": ("revisit", b""),
        "http://b.example/small": ("response", SMALL),
        "http://b.example/empty": ("response", b""),
        "http://b.example/long": ("response", b"long " * 4_000_000),
    }
    original = by_url["http://b.example/first"]
    revisit = by_url["http://a.example/later"]
    source_uri = f"file:{arc_dir}/two.arc.gz#{len(make_version_block(2))}"
    assert (
        original.record_id
        == revisit.refers_to
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, source_uri).urn}>"
    )
    assert (
        original.payload_digest
        == revisit.payload_digest
        == f"sha256:{hashlib.sha256(SHARED).hexdigest()}"
    )
    assert original.date == revisit.refers_to_date == "1999-01-02T03:04:05Z"
    assert (revisit.profile, revisit.head, revisit.ip_address) == (
        REVISIT_PROFILE,
        HTTP_HEADER,
        "192.0.2.7",
    )
    assert by_url["http://a.example/with%20space%E9"].date == "1999-01-02T03:04:00Z"


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    rows = [
        ("resource", "a\r\nInjected: 1", None, ADVERSARIAL_PAYLOAD, "spare"),
        (None, None, None, None, None),
    ] * 2
    column_types = {
        "record_type": "string",
        "target_uri": "string",
        "head": "binary",
        "payload": "binary",
        "block": "string",
    }
    write_warc(make_df(spark, rows, **column_types).coalesce(1), str(tmp_path / "warc"))
    (warc_file,) = (tmp_path / "warc").glob("*.warc.gz")
    remaining = warc_file.read_bytes()
    for *_, payload, _ in rows:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        assert (
            decompressor.eof
            and header.startswith(b"WARC/1.1\r\n")
            and b"\nInjected" not in header
        )
        assert block == (payload or b"") + b"\r\n\r\n" and header.endswith(
            b"Content-Length: %d" % len(payload or b"")
        )
        remaining = decompressor.unused_data
    assert not remaining


def test_reports_corrupt_arc_records_and_recovers_valid_ones(spark, tmp_path):
    valid_record = make_arc_record(1, "http://c.example/good", HTTP_HEADER + b"fine")
    corrupt_files = {
        "wrong_length": make_version_block(1)
        + make_arc_record(1, "http://c.example/x", b"one\ntwo\nthree", length=2)
        + valid_record,
        "truncated": make_version_block(1)
        + valid_record
        + make_arc_record(1, "http://c.example/x", b"cut", length=50),
        "bad_date": make_version_block(1)
        + make_arc_record(1, "http://c.example/x", b"", "19991399000000")
        + valid_record,
        "bad_compression": gzip.compress(make_version_block(1) + valid_record)[:-12],
        "unknown_version": make_version_block(3) + valid_record,
        "no_version_block": valid_record,
    }
    (input_dir := tmp_path / "arc").mkdir()
    for name, content in corrupt_files.items():
        (input_dir / name).write_bytes(content)
    faults_df = (
        read_arc(spark, str(input_dir))
        .dropna(subset="fault")
        .select(F.substring_index("file", "/", -1), "fault")
    )
    assert sorted(faults_df.collect()) == sorted(zip(corrupt_files, corrupt_files))
    with pytest.raises(Exception, match="Faulty ARC record"):
        convert_arc_files(spark, str(input_dir), str(tmp_path / "strict"))
    recovered_df = convert_arc_files(
        spark, str(input_dir), str(tmp_path / "lenient"), skip_faults=True
    )
    assert count_row_values(recovered_df.dropna(subset="target_uri"), "target_uri") == {
        ("http://c.example/good",): 3
    }


def test_reports_warc_digest_and_length_mismatches(spark, tmp_path):
    digest = hashlib.sha256(b"true").hexdigest()
    header = f"WARC/1.0\r\nWARC-Block-Digest: sha256:{digest}\r\nX-Note: a\r\n b\r\ncontent-length: 4\r\n\r\n"
    (tmp_path / "some.warc").write_text(
        f"{header}true\r\n\r\n{header}fake\r\n\r\n{header}cu"
    )
    records = read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert [row.fault for row in records] == [None, "wrong_digest", "wrong_length"]
    assert records[0].headers["x-note"] == "a b"


def test_handles_empty_directory(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert convert_arc_files(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc")
    ).isEmpty()
