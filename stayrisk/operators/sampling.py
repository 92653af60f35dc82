"""Exact-size splits, folds and resampling, plus class weights.

Rows are sampled by thresholding a seeded hash of their key. Finding the threshold takes a few
small aggregations; applying it is a projection, so the rows themselves are never shuffled or sorted.
Inputs are scanned several times and should be materialized tables with a unique integer key and a ``label``.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.draws import DEFAULT_SEED, random_int64, random_int_below
from stayrisk.operators.ordering import running_totals, with_position, with_slices
from stayrisk.schema import KEY, LABEL

SET_NAME = "set_name"
TRAIN = "train"
TEST = "test"
VALIDATION = "validation"
UNUSED = "unused"
TREES, LINEAR = "trees", "linear"

TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.05

# Each pass of the search resolves up to 12 more bits of the threshold.
_UNRESOLVED_BITS = (52, 40, 28, 16, 4, 0)


class ClassCounts(NamedTuple):
    """Row counts per class."""

    negatives: int
    positives: int


def class_counts(df: DataFrame, copies: str | None = None) -> ClassCounts:
    """Count both classes in one pass. ``copies`` names an optional frequency weight column."""
    weight = F.col(copies) if copies else F.lit(1)
    totals = (
        F.zeroifnull(F.sum(F.when(F.col(LABEL) == label, weight))) for label in (0, 1)
    )
    return ClassCounts(*df.agg(*totals).first())


def random_subset_condition(
    df: DataFrame,
    size_fn: Callable[[int], int],
    salt: str,
    seed: int,
    key_col: str = KEY,
) -> Column:
    """Return a condition that selects a uniform random sample of exactly ``size_fn(n)`` of the ``n`` rows."""
    key_hash = random_int64(key_col, salt, seed)
    candidates_df, n_needed = df, None
    for bits in _UNRESOLVED_BITS:
        prefix = F.shiftright(key_hash, bits)
        bucket_counts = sorted(candidates_df.groupBy(prefix).count().collect())
        if n_needed is None:
            n_available = sum(count for _, count in bucket_counts)
            n_needed = size_fn(n_available)
            if n_needed > n_available:
                raise ValueError(
                    f"Cannot draw {n_needed} rows for {salt} from only {n_available}"
                )
        if n_needed == 0:
            return F.lit(False)
        for bucket, count in bucket_counts:
            if n_needed == count:
                return prefix <= bucket
            if n_needed < count:
                candidates_df = df.filter(prefix == bucket)
                break
            n_needed -= count
    raise ValueError(f"Cannot draw an exact subset, because {key_col} is not unique")


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert a float via its decimal representation, so that 0.07 of 100 rows is exactly 7."""
    return Fraction(str(fraction))


def random_fraction_condition(
    df: DataFrame, fraction: float, salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a condition that uniformly samples ``ceil(fraction * n)`` of the ``n`` rows, without stratifying by label."""
    return random_subset_condition(
        df, lambda n: math.ceil(n * _to_exact_fraction(fraction)), salt, seed
    )


def reassign_fraction(
    df: DataFrame,
    source_set: str,
    target_set: str,
    fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Move a fraction of ``source_set``, selected by ``random_fraction_condition``, to ``target_set``."""
    in_source = F.col(SET_NAME) == source_set
    return _reassign_where(
        df,
        in_source
        & random_fraction_condition(df.filter(in_source), fraction, target_set, seed),
        target_set,
    )


def _reassign_where(df: DataFrame, condition: Column, target_set: str) -> DataFrame:
    return df.withColumn(
        SET_NAME, F.when(condition, target_set).otherwise(F.col(SET_NAME))
    )


def train_test_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``set_name``: 'test' for ``ceil(test_fraction * n)`` rows and 'train' for the rest."""
    return reassign_fraction(
        df.withColumn(SET_NAME, F.lit(TRAIN)), TRAIN, TEST, test_fraction, seed
    )


def undersampling_condition(
    df: DataFrame, ratio: float = 1, seed: int = DEFAULT_SEED
) -> Column:
    """Return a condition that keeps all positives and ``floor(ratio * positives)`` negatives.

    Raises ``ValueError`` if there are too few negatives.
    """
    n_negatives = math.floor(class_counts(df).positives * _to_exact_fraction(ratio))
    negatives_df = df.filter(F.col(LABEL) == 0)
    return (F.col(LABEL) == 1) | random_subset_condition(
        negatives_df, lambda _: n_negatives, "undersampling", seed
    )


def undersample_training(
    df: DataFrame, ratio: float = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Balance the 'train' set by marking its excess negatives as 'unused'."""
    in_training = F.col(SET_NAME) == TRAIN
    return _reassign_where(
        df,
        in_training & ~undersampling_condition(df.filter(in_training), ratio, seed),
        UNUSED,
    )


def split_for_stacking(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold out 'test', undersample the rest, and split it evenly into 'trees' and 'linear' for the two stacking layers."""
    split_df = reassign_fraction(
        undersample_training(train_test_split(df, seed=seed), seed=seed),
        TRAIN,
        LINEAR,
        0.5,
        seed,
    )
    return split_df.replace(TRAIN, TREES, SET_NAME)


def with_folds(df: DataFrame, fold_counts: Mapping[str, int]) -> DataFrame:
    """Add a stratified fold column per ``name: k``, splitting each class in key order into ``k`` equal 0-based folds."""
    ranked_df = running_totals(
        with_slices(df, F.col(KEY)).withColumn("_rows", F.lit(1)),
        [LABEL],
        F.col(KEY),
        ["_rows"],
    )
    fold_exprs = (
        F.expr(f"int(_rows_before * {k} DIV _rows_total)").alias(name)
        for name, k in fold_counts.items()
    )
    return ranked_df.select(*df.columns, *fold_exprs)


def with_oversampled_copies(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``n_copies``: 1 for a negative, and the number of times it was sampled for a positive.

    Positives are sampled with replacement to match the number of negatives.
    """
    counts = class_counts(df)
    draws_df = df.sparkSession.range(counts.negatives if counts.positives else 0)
    draw_counts_df = draws_df.groupBy(
        random_int_below(counts.positives, "id", "oversampling", seed).alias("position")
    ).count()
    positives_df = with_position(
        df.filter(F.col(LABEL) == 1), [LABEL], F.col(KEY)
    ).join(draw_counts_df, "position", "left")
    oversampled_df = positives_df.select(
        *df.columns, F.coalesce("count", F.lit(0)).alias("n_copies")
    )
    return (
        df.filter(F.col(LABEL) == 0)
        .withColumn("n_copies", F.lit(1).cast("bigint"))
        .unionByName(oversampled_df)
    )


def expand_copies(df: DataFrame, copies_per_run: int = 10_000) -> DataFrame:
    """Explode to one row per copy, each with a unique ``row_key``.

    Rows with very many copies are first split into batches and repartitioned to avoid skew.
    """
    n_copies = F.col("n_copies")
    batch_start = F.col("_first")
    batch_starts = F.sequence(F.lit(1), n_copies, F.lit(copies_per_run))
    batches_df = df.filter(n_copies > 0).withColumn("_first", F.explode(batch_starts))
    repartitioned_df = batches_df.filter(n_copies <= copies_per_run).union(
        batches_df.filter(n_copies > copies_per_run).repartition(KEY, batch_start)
    )
    exploded_df = repartitioned_df.withColumn(
        "_copy",
        F.explode(
            F.sequence(batch_start, F.least(batch_start + copies_per_run - 1, n_copies))
        ),
    )
    return exploded_df.select(
        F.concat_ws("#", KEY, "_copy").alias("row_key"), *df.drop("n_copies").columns
    )


def balanced_weight(counts: ClassCounts) -> Column:
    """Return row weights that give each class half of the total weight and sum to the row count."""
    neg_weight, pos_weight = (sum(counts) / (2 * max(count, 1)) for count in counts)
    return F.when(F.col(LABEL) == 1, pos_weight).otherwise(neg_weight)


def positive_weight(counts: ClassCounts) -> Column:
    """Return row weights that scale the positives to the same total as the negatives, which have weight 1."""
    return F.when(
        F.col(LABEL) == 1, counts.negatives / max(counts.positives, 1)
    ).otherwise(1.0)
