"""Jobs that split the cohort and rebalance its classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk import recipes
from stayrisk.functions.draws import DEFAULT_SEED
from stayrisk.functions.vectors import FEATURES, array_sum
from stayrisk.operators import sampling
from stayrisk.operators.neighbours import DEFAULT_RECALL, nearest_neighbours
from stayrisk.operators.sampling import SET_NAME, TEST, TRAIN
from stayrisk.operators.smote import synthetic_positives, with_synthetic_rows
from stayrisk.plans.inputs import (
    read_cohort,
    materialize_cohort,
    materialize_cohort_for_recipe,
)
from stayrisk.plans.reports import report_class_counts, report_splits
from stayrisk.schema import KEY, LABEL
from stayrisk.sources.job_folder import JobFolder
from stayrisk.sources.scratch import materialize


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_share: float = sampling.TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create a reproducible random train/test split with exact sizes, and write the cohort partitioned by split."""
    out = JobFolder.open(spark, "train_test_split", output_dir)
    is_test = sampling.random_fraction_condition(
        materialize_cohort(spark, data_dir, KEY), test_share, TEST, seed
    )
    cohort = read_cohort(spark, data_dir, wide=True).withColumn(
        SET_NAME, F.when(is_test, TEST).otherwise(TRAIN)
    )
    splits_df = out.write("stays", cohort, partition_by=SET_NAME)
    report_splits(out, splits_df)
    return splits_df.select(KEY, LABEL, SET_NAME)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cohort stays to stratified folds, in key order, for 5-fold and 9-fold cross-validation."""
    return sampling.with_folds(
        materialize_cohort(spark, data_dir, KEY, LABEL),
        {"fold_of_5": 5, "fold_of_9": 9},
    )


def oversample_minority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample readmitted stays with replacement, write the balanced cohort, and return each stay's copy count."""
    out = JobFolder.open(spark, "oversample_minority", output_dir)
    copy_counts_df = sampling.with_oversampled_copies(
        materialize_cohort(spark, data_dir), seed
    )
    report_class_counts(
        out, after=out.write("balanced", sampling.expand_copies(copy_counts_df))
    )
    return copy_counts_df.select(KEY, LABEL, "n_copies")


def undersample_majority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ratio: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a cohort undersampled to ``ratio`` negatives per readmitted stay, and return whether each stay was kept."""
    out = JobFolder.open(spark, "undersample_majority", output_dir)
    labels_df = materialize_cohort(spark, data_dir, KEY, LABEL)
    is_kept = sampling.undersampling_condition(labels_df, ratio, seed)
    balanced_df = out.write(
        "balanced", read_cohort(spark, data_dir, wide=True).filter(is_kept)
    )
    report_class_counts(out, before=labels_df, after=balanced_df)
    return labels_df.withColumn("is_kept", is_kept)


def stacking_partition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out a test split, then balance and halve the rest so the two stacking layers train on disjoint stays."""
    splits_df = sampling.split_for_stacking(
        materialize_cohort(spark, data_dir, KEY, LABEL), seed
    )
    report_splits(JobFolder.open(spark, "stacking_partition", output_dir), splits_df)
    return splits_df


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort stay's balanced and positive-class training weights to offset class imbalance."""
    cohort = materialize_cohort(spark, data_dir, KEY, LABEL)
    counts = sampling.class_counts(cohort)
    return cohort.withColumns(
        {
            "balanced_weight": sampling.balanced_weight(counts),
            "positive_weight": sampling.positive_weight(counts),
        }
    )


def _minority_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    cohort = materialize_cohort_for_recipe(spark, data_dir, recipes.LINEAR)
    return materialize(
        recipes.LINEAR.fit(cohort).sparse_features(
            cohort.filter(F.col(LABEL) == 1), [KEY]
        )
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each readmitted stay's five exact nearest minority-class neighbours in the linear models' feature space."""
    return nearest_neighbours(_minority_feature_vectors(spark, data_dir))


def minority_neighbours_approx(
    spark: SparkSession, data_dir: str, *, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Approximate ``minority_neighbours``, searching only enough candidates to reach the target ``recall``."""
    return nearest_neighbours(_minority_feature_vectors(spark, data_dir), recall=recall)


def smote_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a cohort balanced with SMOTE, and return the lineage of each synthetic row."""
    out = JobFolder.open(spark, "smote_rows", output_dir)
    cohort = materialize_cohort_for_recipe(spark, data_dir, recipes.LINEAR)
    preparation = recipes.LINEAR.fit(cohort)
    features_df = materialize(preparation.sparse_features(cohort, [KEY, LABEL]))
    balanced_df = with_synthetic_rows(
        features_df,
        synthetic_positives(features_df, seed=seed),
        ("synthetic_no", "neighbour_id", "gap"),
    )
    tables = out.write_all(
        balanced=lambda: balanced_df, feature_names=preparation.feature_names
    )
    report_class_counts(out, after=tables["balanced"])

    values = F.col(FEATURES)["values"]
    measures = preparation.recipe.measures
    synthetic_df = tables["balanced"].filter(F.col("synthetic_no").isNotNull())
    return synthetic_df.select(
        *("synthetic_no", F.col(KEY).alias("base_id"), "neighbour_id", "gap"),
        *(values[index].alias(name) for index, name in enumerate(measures)),
        array_sum(F.slice(values, len(measures) + 1, F.size(values))).alias(
            "dummy_sum"
        ),
    )
