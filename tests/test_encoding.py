"""Test vocabulary fitting and label encoding."""

import pytest

from stayrisk import limits
from stayrisk.operators.bounded import local_table
from stayrisk.operators.encoding import Vocabulary


def make_text_df(spark, *values):
    return local_table(
        spark,
        [{"no": index, "text": text} for index, text in enumerate(values)],
        "no int, text string",
    )


def test_fit_scans_input_once_despite_long_category_value(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = make_text_df(spark, "a", "a", "b" * 1000, None)
    assert Vocabulary.fit(df.mapInArrow(count_rows, df.schema), ["text"]).summary[
        "text"
    ] == (2, "a", 0)
    assert rows_read.value == 4


@pytest.mark.parametrize("inline_levels", [1, 2000])
def test_unseen_categories_get_next_code_and_nulls_are_preserved(
    spark, monkeypatch, inline_levels
):
    monkeypatch.setattr(limits, "INLINE_LEVELS", inline_levels)
    encoded_df = Vocabulary.fit(make_text_df(spark, "b", "a"), ["text"]).label_encode(
        make_text_df(spark, "a", "b", "c", None)
    )
    assert dict(encoded_df.collect()) == {0: 0, 1: 1, 2: 2, 3: None}
