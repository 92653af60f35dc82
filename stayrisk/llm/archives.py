"""Convert legacy ARC web archives, versions 1 and 2, to WARC 1.1 (ISO 28500), and read both formats.

I/O uses Spark's built-in readers and writers, so any Hadoop file system is supported and a failed task leaves no
partially written archive. Each task loads one compressed file at a time, which Spark limits to 2 GiB; ARC files are
typically 100 MB and WARC files 1 GB.
"""

import gzip
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayrisk.llm.corpus import store, store_for_join
from stayrisk.llm.kernels.archive_records import arc_records, iter_records, warc_records
from stayrisk.llm.kernels.batches import record_batches
from stayrisk.llm.skew import skew_join
from stayrisk.sources import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps record column names to WARC header fields.
WARC_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_target_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}

_RECORD_KEY = ["file", "offset"]
_RECORD_FIELDS = [
    ("file", "string"),
    ("offset", "int64"),
    ("fault", "string"),
    ("head", "binary"),
    ("payload", "binary"),
]
_ARC_STRING_FIELDS = (
    "url",
    "ip_address",
    "archive_date",
    "content_type",
    "result_code",
    "checksum",
    "location",
)
_ARC_SCHEMA = pa.schema(
    [
        *_RECORD_FIELDS,
        ("version", "int32"),
        *((name, "string") for name in _ARC_STRING_FIELDS),
    ]
)
_WARC_SCHEMA = pa.schema(
    [*_RECORD_FIELDS, ("headers", pa.map_(pa.string(), pa.string()))]
)
_HTTP_HEAD = re.compile(rb"HTTP/\d.*?(?:\n\r?\n|\Z)", re.DOTALL)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped ARC files under a path.

    Columns: ``file``, uncompressed ``offset``, ``fault`` (null for valid records), the HTTP ``head`` (empty if
    absent), the raw ``payload``, the format ``version`` and the fields of the header line.
    """
    records = _read_records(spark, path, arc_records, _ARC_SCHEMA)
    date_fault = F.when(
        F.rtrim(_warc_date(), F.lit("Z")).try_cast("timestamp_ntz").isNull(), "bad_date"
    )
    return records.withColumn("fault", F.coalesce("fault", date_fault))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC records, with the ``WARC_FIELDS`` columns and a map of all ``headers`` keyed by lowercase name.

    The other columns are as in ``read_arc``. A SHA-256 block digest mismatch is reported in ``fault``.
    """
    records = _read_records(spark, path, warc_records, _WARC_SCHEMA)
    records = records.withColumns(
        {name: F.col("headers")[field.lower()] for name, field in WARC_FIELDS.items()}
    )
    is_corrupt = F.col("block_digest").rlike("^sha256:[0-9a-f]{64}$") & (
        F.col("block_digest") != _digest(_content_block())
    )
    return records.withColumn(
        "fault", F.coalesce("fault", F.when(is_corrupt, "wrong_digest"))
    )


def convert_arc_files(
    spark: SparkSession,
    arc_path: str,
    warc_path: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
    skip_faults: bool = False,
) -> DataFrame:
    """Convert all ARC files under a path to ``.warc.gz`` files in a new directory, and read them back with ``read_warc``.

    A version block becomes a ``warcinfo`` record, an HTTP capture a ``response`` and anything else a ``resource``.
    Record IDs are name-based UUIDs derived from the file and offset, so they are stable across runs. Responses with
    identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first is kept and the rest become
    ``revisit`` records that refer to it. Duplicates are ordered by ``precedence``, an expression over the ``read_arc``
    columns that defaults to the capture date, with nulls last and ties broken by file and offset. Duplicate detection
    shuffles digests rather than payloads.

    A malformed record fails the job unless ``skip_faults`` is set; use ``read_arc`` to list such records. Empty payloads
    and duplicate captures are valid records, unknown IP addresses are omitted, and empty input produces no records.
    """
    records = read_arc(spark, arc_path)
    is_valid = F.col("fault").isNull()
    error_expr = F.raise_error(
        F.format_string(
            "Faulty ARC record (%s) in %s at offset %d", "fault", *_RECORD_KEY
        )
    )
    records = records.where(
        is_valid if skip_faults else F.when(is_valid, True).otherwise(error_expr)
    )
    converted = _arc_to_warc(
        records.withColumn(
            "precedence", _warc_date() if precedence is None else precedence
        )
    )
    write_warc(_with_revisit_records(converted, min_revisit_bytes), warc_path)
    return read_warc(spark, warc_path)


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``head``, ``payload`` and any non-null ``WARC_FIELDS`` columns to ``.warc.gz`` files in a new directory."""
    records = records.withColumn("block", _content_block()).withColumn(
        "block_digest", _digest(F.col("block"))
    )
    fields = [
        F.concat(F.lit(f"{field}: "), name)
        for name, field in WARC_FIELDS.items()
        if name in records.columns
    ]
    header_lines = (F.translate(field, "\r\n", "  ") for field in fields)
    content_length = F.format_string("Content-Length: %d\r\n\r\n", F.length("block"))
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, content_length).cast(
        "binary"
    )
    write_gzip_members(
        records.select(F.concat(header, "block", F.lit(b"\r\n\r\n"))), path, ".warc.gz"
    )


def write_gzip_members(
    df: DataFrame, path: str, suffix: str, compression_level: int = 1
) -> None:
    """Write a binary column to a new directory, with one file per task and each value as a separate gzip member.

    Spark's text writer copies bytes unchanged but appends a separator to each value. A gzip member ends with the high
    byte of its uncompressed length, which is zero below 16 MiB, so a NUL separator supplies that byte. Values larger
    than 8 MiB are split across multiple members.
    """

    def compress_value(value: bytes) -> bytes:
        chunks = (
            value[start : start + 2**23] for start in range(0, len(value) or 1, 2**23)
        )
        return b"".join(
            gzip.compress(chunk, compression_level, mtime=0) for chunk in chunks
        )[:-1]

    def compress_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            (compress_value(value.as_py()) for value in values), pa.binary()
        )

    compressed = F.arrow_udf(compress_batch, "binary")("content").cast("string")
    df.toDF("content").select(compressed).write.text(
        path, compression="none", lineSep="\0"
    )
    for name in files.list_names(df.sparkSession, path):
        if name.endswith(".txt"):
            files.rename(
                df.sparkSession,
                f"{path}/{name}",
                f"{path}/{name.removesuffix('.txt')}{suffix}",
            )


def _read_records(
    spark: SparkSession, path: str, parser: Callable, schema: pa.Schema
) -> DataFrame:
    def parse_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in iter_records(content.as_py(), parser):
                    block = record.pop("block", b"")
                    head_end = (
                        head_match.end()
                        if (head_match := _HTTP_HEAD.match(block))
                        else 0
                    )
                    yield record | {
                        "file": file,
                        "head": block[:head_end],
                        "payload": block[head_end:],
                    }

    archives = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return archives.select("path", "content").mapInArrow(
        lambda batches: record_batches(parse_records(batches), schema, "payload"),
        from_arrow_schema(schema),
    )


def _content_block() -> Column:
    return F.concat(F.coalesce("head", F.lit(b"")), F.coalesce("payload", F.lit(b"")))


def _digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def _warc_date() -> Column:
    """Convert an ARC date to W3C format. ARC dates are in UTC and may omit seconds or include fractional seconds."""
    return F.regexp_replace(
        F.rpad("archive_date", 14, "0"),
        r"(.{4})(..)(..)(..)(..)(..)",
        "$1-$2-$3T$4:$5:$6Z",
    )


def _name_based_id(name: Column) -> Column:
    """Build a WARC record ID from the version 5 UUID of a name in the URL namespace (RFC 4122)."""
    hex_digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(
        F.substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).{8}(.)"
    return F.regexp_replace(
        F.concat(hex_digest, variant), uuid_pattern, r"<urn:uuid:$1-$2-5$3-$6$4-$5>"
    )


def _arc_to_warc(records: DataFrame) -> DataFrame:
    is_info = F.col("url").startswith("filedesc://")
    is_http = F.length("head") > 0
    info_payload = F.format_string(
        "format: WARC File Format 1.1\r\nconverted-from: %s\r\narc-version-block: %s\r\n",
        "url",
        F.trim(F.regexp_replace(F.col("payload").cast("string"), r"\s+", " ")),
    )
    content_type = (
        F.when(is_info, "application/warc-fields")
        .when(is_http, "application/http;msgtype=response")
        .when(F.col("content_type").contains("/"), F.col("content_type"))
        .otherwise("application/octet-stream")
    )
    return records.select(
        *_RECORD_KEY,
        "precedence",
        F.when(is_info, "warcinfo")
        .when(is_http, "response")
        .otherwise("resource")
        .alias("record_type"),
        _name_based_id(F.concat_ws("#", *_RECORD_KEY)).alias("record_id"),
        _warc_date().alias("date"),
        F.when(~is_info, F.replace("url", F.lit(" "), F.lit("%20"))).alias(
            "target_uri"
        ),
        F.when(
            ~is_info & ~F.col("ip_address").isin("-", "0", "0.0.0.0"),
            F.col("ip_address"),
        ).alias("ip_address"),
        F.when(~is_info, _digest(F.col("payload"))).alias("payload_digest"),
        content_type.alias("content_type"),
        "head",
        F.when(is_info, info_payload.cast("binary"))
        .otherwise(F.col("payload"))
        .alias("payload"),
    )


def _with_revisit_records(records: DataFrame, min_bytes: int) -> DataFrame:
    sort_keys = [F.isnull("precedence").alias("unranked"), "precedence", *_RECORD_KEY]
    capture = F.struct(*sort_keys, "record_id", "target_uri", "date")
    candidates = records.where(
        (F.col("record_type") == "response") & (F.length("payload") >= min_bytes)
    )
    captures = store(candidates.select("payload_digest", capture.alias("capture")))
    originals = captures.groupBy("payload_digest").agg(
        F.min("capture").alias("original"), F.count("*").alias("count")
    )
    revisits = (
        skew_join(
            captures,
            originals.where("count > 1"),
            ["payload_digest"],
            "count",
            F.col("capture.record_id"),
        )
        .where(F.col("capture.record_id") != F.col("original.record_id"))
        .select(
            *(F.col("capture")[name].alias(name) for name in _RECORD_KEY), "original"
        )
    )
    is_revisit = F.col("original").isNotNull()
    return records.join(store_for_join(revisits), _RECORD_KEY, "left").withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise(
                F.col("record_type")
            ),
            "payload": F.when(~is_revisit, F.col("payload")),
            "profile": F.when(is_revisit, REVISIT_PROFILE),
            "refers_to": F.col("original.record_id"),
            "refers_to_target_uri": F.col("original.target_uri"),
            "refers_to_date": F.col("original.date"),
        }
    )
