"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.functions.recodes import readmission_label
from stayrisk.operators.confusion import is_valid_probability
from stayrisk.operators.preparation import Recipe
from stayrisk.operators.selection import select_cohort
from stayrisk.schema import KEY, LABEL
from stayrisk.sources.scratch import materialize
from stayrisk.sources.tables import read_table

# Up to this many columns are cheaper to shuffle with the stays than to fetch in a second scan.
_MAX_NARROW_COLUMNS = 12


def read_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stays, including duplicates."""
    return read_table(spark, data_dir, "encounters")


def read_cohort(spark: SparkSession, data_dir: str, *, wide: bool = False) -> DataFrame:
    """Read the labelled first-stay cohort for single-pass jobs. Set ``wide`` if the job reads most columns."""
    return select_cohort(read_stays(spark, data_dir), in_place=wide)


def materialize_cohort(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the given cohort columns (all by default) so multi-pass jobs do not recompute the cohort."""
    wide = not columns or len(columns) > _MAX_NARROW_COLUMNS
    return materialize(read_cohort(spark, data_dir, wide=wide).select(*columns or "*"))


def materialize_cohort_for_recipe(
    spark: SparkSession, data_dir: str, recipe: Recipe
) -> DataFrame:
    """Materialize the cohort with only the key, the label and the recipe's input columns."""
    return materialize_cohort(spark, data_dir, KEY, LABEL, *recipe.inputs)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all risk scores and add the readmission ``label`` column."""
    return read_table(spark, data_dir, "risk_scores").withColumn(
        LABEL, readmission_label()
    )


def read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the risk scores that are valid probabilities."""
    return read_scores(spark, data_dir).filter(is_valid_probability())
