"""Select rows from wide Parquet tables by a few columns without shuffling the rest (late materialization).

Only the columns used for selection and each row's file position are shuffled. The selection is stored as a bitmap
with one bit per row, which filters a second scan.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.operators.bounded import is_small
from stayrisk.sources.scratch import materialize

_ROWS_PER_WORD = 64
_WORDS_PER_RUN = 64


def select_rows_in_place(
    selector: Callable[[DataFrame], DataFrame], *tables: DataFrame
) -> DataFrame:
    """Union the tables by name and return the rows kept by ``selector``, which must pass through any extra columns.

    Each table must be read directly from Parquet, with only deterministic filters and projections applied.
    """
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index").alias("_row")
    indexed = (
        df.select("*", F.xxhash64(F.lit(i), file_path).alias("_file"), row_index)
        for i, df in enumerate(tables)
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), indexed)

    run_index = F.expr(f"_row DIV {_ROWS_PER_WORD * _WORDS_PER_RUN}").alias("_run")
    word_index = F.expr(f"int(_row DIV {_ROWS_PER_WORD} % {_WORDS_PER_RUN})")
    bit_mask = F.expr(f"shiftleft(1L, int(_row % {_ROWS_PER_WORD}))")
    bitmaps = materialize(
        selector(combined)
        .groupBy("_file", run_index, word_index.alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .groupBy("_file", "_run")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")
        )
        .selectExpr(
            "_file",
            "_run",
            f"transform(sequence(0, {_WORDS_PER_RUN - 1}), n -> words[n]) AS _words",
        )
    )
    # If the bitmaps are too large to broadcast, use a shuffle hash join, which costs one shuffle but no sort.
    join_hint = "broadcast" if is_small(bitmaps) else "shuffle_hash"
    joined = combined.select("*", run_index).join(
        bitmaps.hint(join_hint), ["_file", "_run"]
    )
    return joined.filter(F.get("_words", word_index).bitwiseAND(bit_mask) != 0).drop(
        "_file", "_run", "_row", "_words"
    )
