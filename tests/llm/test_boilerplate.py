"""Tests for per-host line deduplication, checked against a brute-force reference."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stayrisk import limits
from stayrisk.llm import skew
from stayrisk.llm.boilerplate import drop_boilerplate, extract_host, remove_boilerplate
from tests.llm.samples import (
    count_row_values,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    make_df,
)


def remove_boilerplate_brute_force(
    rows: list[tuple], max_ratio: float, min_pages: int
) -> Counter:
    pages_per_host = Counter(host or "" for _, _, host in rows)
    pages_per_line = Counter(
        (host or "", line)
        for _, text, host in rows
        for line in {line.strip() for line in (text or "").split("\n")}
    )

    def clean_page(text: str | None, host: str) -> tuple:
        lines = [] if text is None else text.split("\n")
        counts = [
            pages_per_line[host, line.strip()] if line.strip() else 0 for line in lines
        ]
        content_lines = [
            line
            for line, n in zip(lines, counts)
            if n < min_pages or n / pages_per_host[host] <= max_ratio
        ]
        return (
            None if text is None else "\n".join(content_lines),
            len(lines),
            len(lines) - len(content_lines),
        )

    return Counter(
        (doc_id, *clean_page(text, host or "")) for doc_id, text, host in rows
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    def make_page(index: int) -> str:
        extra_lines = (
            ["on a tenth"] * (index < 4)
            + ["on more"] * (index < 5)
            + ["own refrain"] * 9 * (index == 7)
        )
        return "\n".join(
            ["menu", make_random_text(index, 8), "", *extra_lines, " menu\r"]
        )

    mirrored_text = make_random_text(50, 30_000).replace(" ", "\n")
    return [
        *((doc_id, make_page(doc_id), "big") for doc_id in range(40)),
        *((doc_id, "menu\nsame", "tiny") for doc_id in (50, 51)),
        *((doc_id, mirrored_text, "mirror") for doc_id in (60, 61, 62)),
        *(
            (70 + index, f"footer\n{index}", host)
            for index, host in enumerate([None, "", None])
        ),
        *((*row, None) for row in make_edge_case_rows()),
    ]


@pytest.mark.parametrize("small_rows", [limits.SMALL_TABLE_ROWS, 1])
def test_removes_lines_by_per_host_document_frequency(
    spark, rows, monkeypatch, small_rows
):
    monkeypatch.setattr(limits, "SMALL_TABLE_ROWS", small_rows)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    cleaned_df = remove_boilerplate(
        make_documents_df(spark, rows, source="string"), F.col("source"), max_ratio=0.1
    )
    actual = count_row_values(
        cleaned_df, "doc_id", "text", "n_lines", "n_removed_lines"
    )
    assert actual == remove_boilerplate_brute_force(rows, 0.1, 3)
    assert {
        (0, f"{make_random_text(0, 8)}\n\non a tenth", 6, 3),
        (50, "menu\nsame", 2, 0),
        (60, "", 30_000, 30_000),
    } <= set(actual)


def test_preserves_other_columns_and_overwrites_output_columns(spark):
    docs_df = make_documents_df(
        spark, [(1, "a", "s", "old")], source="string", N_LINES="string"
    )
    assert drop_boilerplate(docs_df, F.col("source")).collect() == docs_df.collect()
    cleaned_df = remove_boilerplate(docs_df, F.col("source"))
    assert cleaned_df.select("n_lines", "host", "`odd.name`").first() == (
        1,
        "spare",
        "spare",
    )


def test_extracts_host_from_url(spark):
    hosts = {
        "HTTPS://me@Example.org:80/a?b": "example.org",
        "http://[::1]/": "[::1]",
        "Src1": "Src1",
        None: None,
    }
    assert (
        dict(
            make_df(spark, zip(hosts), url="string")
            .select("url", extract_host(F.col("url")))
            .collect()
        )
        == hosts
    )


def test_handles_empty_input(spark):
    assert remove_boilerplate(
        make_documents_df(spark, [], source="string"), F.col("source")
    ).isEmpty()
