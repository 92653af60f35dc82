"""Batch scoring with externally supplied logistic models and tree ensembles, or models saved by the training jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.functions.numeric import predicted_class
from stayrisk.functions.vectors import FEATURES
from stayrisk.models.risk_model import RiskModel
from stayrisk.operators.ensembles import Ensembles, index_features
from stayrisk.operators.linear_terms import LinearTerms
from stayrisk.operators.selection import newest_messages
from stayrisk.plans.inputs import read_stays, materialize_cohort
from stayrisk.schema import CODES, IDS, KEY, MEASURES
from stayrisk.sources.job_folder import JobFolder
from stayrisk.sources.tables import read_table

# Columns that a pretrained tree may split on.
TREE_FEATURES = MEASURES + CODES


def score_feed(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each stay's latest feed message with a model saved by a training job, and write the scores."""
    stays = newest_messages(read_table(spark, data_dir, "encounter_feed"))
    scores = RiskModel.load(spark, model_dir).score(stays, IDS)
    return JobFolder.open(spark, "score_feed", output_dir).write("scores", scores)


def score_with_linear_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the readmission probability and predicted class for each stay and pretrained logistic model."""
    models = LinearTerms.from_table(read_table(spark, data_dir, "linear_terms"))
    # Deduplicate after scoring, when each row has a few numeric columns instead of fifty.
    log_odds = models.log_odds(read_stays(spark, data_dir), [KEY]).distinct()
    return JobFolder.open(spark, "score_with_linear_models", output_dir).write(
        "scores", models.predictions(log_odds)
    )


def _load_ensembles(spark: SparkSession, data_dir: str) -> Ensembles:
    return Ensembles(
        index_features(read_table(spark, data_dir, "tree_nodes"), TREE_FEATURES),
        ("model_name",),
    )


def _assemble_tree_features(stays: DataFrame) -> DataFrame:
    return stays.select(KEY, F.array(*TREE_FEATURES).alias(FEATURES))


def score_with_tree_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the readmission probability and predicted class for each stay and pretrained tree ensemble."""
    stays = read_stays(spark, data_dir).select(KEY, *TREE_FEATURES).distinct()
    scored = _load_ensembles(spark, data_dir).probabilities(
        _assemble_tree_features(stays)
    )
    scores = scored.select(
        "model_name", KEY, "prob", predicted_class(F.col("prob")).alias("prediction")
    )
    return JobFolder.open(spark, "score_with_tree_models", output_dir).write(
        "scores", scores
    )


def leaf_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each cohort stay's one-hot leaf indices in the pretrained trees, and write the leaf-to-index mapping."""
    ensembles = _load_ensembles(spark, data_dir)
    cohort = _assemble_tree_features(
        materialize_cohort(spark, data_dir, KEY, *TREE_FEATURES)
    )
    leaves = ensembles.reached_leaves(cohort)
    JobFolder.open(spark, "leaf_features", output_dir).write("slots", leaves)
    leaf_slots_col = F.array_join(F.col("slots").cast("array<string>"), ",").alias(
        "leaf_slots"
    )
    return ensembles.leaf_slots(cohort, leaves).select(
        "model_name", KEY, leaf_slots_col, "n_slots"
    )
