"""Per-host line deduplication: a line is boilerplate if it appears on too many pages of the same host.

The same line may be a footer on one host and content on another, so counts are never aggregated across hosts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.corpus import document_key_columns, unpack_row, pack_row
from stayrisk.llm.skew import skew_join

MAX_RATIO = 0.05
MIN_PAGES = 3

_WHITESPACE = " \t\r\x0b\x0c"
_URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL. Other values, such as bare hosts or source names, are unchanged."""
    return F.coalesce(
        F.nullif(F.lower(F.regexp_extract(url, _URL_HOST, 1)), F.lit("")), url
    )


def remove_boilerplate(
    docs: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a host's pages and on at least ``min_pages`` pages.

    ``min_pages`` protects hosts with so few pages that every line exceeds the ratio. Lines are split on ``\\n`` and
    trimmed for comparison. A line is counted once per page, but every occurrence of a boilerplate line is removed.

    Returns all input rows and columns, with the cleaned ``text``, ``n_lines`` and ``n_removed_lines``; these overwrite
    input columns of the same names. Blank lines are always kept, and null text stays null but counts as a page. Null
    and empty hosts are grouped together. Duplicate rows count as separate pages. Empty input returns no rows.
    """
    n_lines, n_remaining = (
        F.zeroifnull(F.array_size(name)).cast("bigint") for name in ("lines", "content")
    )
    cleaned = _with_content_lines(docs, host, max_ratio, min_pages)
    return unpack_row(
        cleaned,
        text=F.array_join("content", "\n"),
        n_lines=n_lines,
        n_removed_lines=n_lines - n_remaining,
    )


def drop_boilerplate(
    docs: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Like ``remove_boilerplate``, but return only the input columns, without the line counts."""
    return unpack_row(
        _with_content_lines(docs, host, max_ratio, min_pages),
        text=F.array_join("content", "\n"),
    )


def _with_content_lines(
    docs: DataFrame, host: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each input ``row`` with all of its ``lines`` and the non-boilerplate lines as ``content``."""
    host_key = F.coalesce(host.cast("string"), F.lit("")).alias("host")
    boilerplate = _find_boilerplate_keys(
        docs.select(host_key, "text"), max_ratio, min_pages
    )
    pages = docs.select(
        pack_row(), host_key, F.struct(*document_key_columns()).alias("page")
    )
    content = F.filter(
        "lines",
        lambda line: ~_sorted_contains(F.col("keys"), F.col("steps"), _line_key(line)),
    )
    return (
        skew_join(pages, boilerplate, ["host"], "n_pages", F.col("page"), "left")
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn("content", content)
    )


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_WHITESPACE)))


def _find_boilerplate_keys(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Collect sorted boilerplate line hashes per host. Each has fewer than its mean lines per page / ``max_ratio``."""
    page_counts = pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    frequent_lines = (
        pages.select(
            "host",
            F.explode(
                F.array_distinct(F.transform(F.split("text", "\n"), _line_key))
            ).alias("key"),
        )
        .filter(F.col("key") != _line_key(F.lit("")))
        .groupBy("host", "key")
        .count()
        .filter(F.col("count") >= min_pages)
    )
    exponents = F.sequence(F.floor(F.log2(F.size("keys"))), F.lit(0))
    return (
        skew_join(frequent_lines, page_counts, ["host"], "n_pages", F.col("key"))
        .filter(F.col("count") / F.col("n_pages") > max_ratio)
        .groupBy("host", "n_pages")
        .agg(F.sort_array(F.collect_list("key")).alias("keys"))
        .withColumn(
            "steps",
            F.transform(
                exponents, lambda exponent: F.pow(F.lit(2), exponent).cast("int")
            ),
        )
    )


def _sorted_contains(values: Column, steps: Column, value: Column) -> Column:
    """Binary search in descending powers of two, avoiding quadratic time on long, boilerplate-heavy pages."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(values, index + step) <= value, index + step).otherwise(
            index
        )

    return F.get(values, F.aggregate(steps, F.lit(0), advance)).eqNullSafe(value)
