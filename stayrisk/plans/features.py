"""Feature engineering jobs for the cohort and for incoming stays."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stayrisk import recipes
from stayrisk.concurrency import run_concurrently
from stayrisk.functions.recodes import readmission_yes_no
from stayrisk.operators.bounded import join_lookup
from stayrisk.operators.preparation import Preparation, Recipe
from stayrisk.operators.scaling import find_outliers
from stayrisk.operators.selection import (
    newest_messages,
    select_cohort,
    selection_funnel,
)
from stayrisk.plans.ingestion import load_exports
from stayrisk.plans.inputs import read_cohort, read_stays, materialize_cohort_for_recipe
from stayrisk.schema import IDS, KEY, LABEL, OUTCOME, STAY_COLUMNS
from stayrisk.sources.job_folder import JobFolder
from stayrisk.sources.scratch import materialize
from stayrisk.sources.tables import read_table

PREPARED = "prepared"
PREPARATION = "preparation"

_LONG_FORMAT_COLUMNS = ("column_name", "feature", "feature_value")


def _prepare(
    out: JobFolder,
    cohort: DataFrame,
    recipe: Recipe,
    ids: tuple[str, ...],
    target: str,
    long_form: bool = False,
) -> DataFrame:
    """Fit a recipe on the cohort, then save the ``Preparation`` and the resulting table of IDs, features and target."""
    if recipe.deskew or recipe.standardize or recipe.encoding:
        cohort = materialize(cohort.select(*ids, target, *recipe.inputs))
    preparation = recipe.fit(cohort)
    if recipe.encoding == "dummies":
        out.write("feature_names", preparation.feature_names())
    if recipe.encoding == "dummies" and long_form:
        df = preparation.long_dummies(cohort, [*ids, target]).select(
            *ids, *_LONG_FORMAT_COLUMNS, target
        )
    else:
        df = _move_target_last(preparation.transform(cohort, [*ids, target]), target)
    return run_concurrently(
        out.spark,
        lambda: out.write(PREPARED, df),
        lambda: out.save(PREPARATION, preparation),
    )[0]


def _move_target_last(df: DataFrame, target: str) -> DataFrame:
    return df.select(*df.drop(target).columns, target)


def _report_shapes(out: JobFolder, **tables: DataFrame) -> None:
    counts = run_concurrently(out.spark, *(df.count for df in tables.values()))
    out.report(
        "shapes",
        {
            name: {"rows": n, "columns": len(tables[name].columns)}
            for name, n in zip(tables, counts)
        },
    )


def prepare_standard(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    *,
    label_codes: bool = True,
    dummies: bool = False,
    deskew: bool = False,
    standardize: bool = False,
    diagnosis_groups: bool = False,
    long_form: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Write a feature table from a directory of CSV exports. See ``standard_recipe`` for the options.

    Invalid lines are quarantined. If exports have conflicting records for a stay, the line that sorts first is used.
    Dummies are written as sparse rows or, with ``long_form``, as one row per measure and per non-zero dummy.
    """
    out = JobFolder.open(spark, "prepare_standard", output_dir)
    stays = load_exports(out, csv_dir, line_end)
    recipe = recipes.standard_recipe(
        label_codes, dummies, deskew, standardize, diagnosis_groups
    )
    prepared = _prepare(
        out, select_cohort(stays, tie_break=["raw_line"]), recipe, IDS, LABEL, long_form
    )
    _report_shapes(out, before=stays.select(*STAY_COLUMNS), after=prepared)
    return prepared


def prepare_clean_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a human-readable cohort, dropping sparse and constant columns and replacing unknowns with 'Missing'."""
    out = JobFolder.open(spark, "prepare_clean_cohort", output_dir)
    stays = read_stays(spark, data_dir)
    prepared = _prepare(
        out, select_cohort(stays, in_place=True), recipes.CLEAN, (KEY,), LABEL
    )
    _report_shapes(out, before=stays, after=prepared)
    return prepared


def prepare_linear_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the linear models' features in long format: Box-Cox transformed measures and non-zero dummies."""
    out = JobFolder.open(spark, "prepare_linear_features", output_dir)
    cohort = materialize_cohort_for_recipe(spark, data_dir, recipes.LINEAR)
    preparation = recipes.LINEAR.fit(cohort)
    df = preparation.long_dummies(cohort, [KEY, LABEL]).select(
        KEY, *_LONG_FORMAT_COLUMNS, LABEL
    )
    prepared, *_ = run_concurrently(
        spark,
        lambda: out.write(PREPARED, df),
        lambda: out.save(PREPARATION, preparation),
        lambda: out.write("dummy_columns", preparation.indicators.slots),
    )
    return prepared


def prepare_tree_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tuned tree models' features: standardised measures and label encodings, including raw diagnoses."""
    out = JobFolder.open(spark, "prepare_tree_features", output_dir)
    return _prepare(
        out, read_cohort(spark, data_dir, wide=True), recipes.TREE, (KEY,), LABEL
    )


def prepare_stacking_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stacked models' features: Box-Cox transformed measures and label encodings, with diagnosis groups."""
    out = JobFolder.open(spark, "prepare_stacking_features", output_dir)
    return _prepare(
        out, read_cohort(spark, data_dir, wide=True), recipes.STACKING, (KEY,), LABEL
    )


def prepare_exploratory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write label-encoded and dummy-encoded versions of the exploratory cohort, and return the label-encoded one.

    Also writes the selection funnel and a table of outliers. Outliers are not removed from the cohort.
    """
    out = JobFolder.open(spark, "prepare_exploratory", output_dir)
    stays = read_stays(spark, data_dir)
    return write_exploratory_tables(
        out, stays, materialize(select_cohort(stays, in_place=True))
    )


def write_exploratory_tables(
    out: JobFolder, stays: DataFrame, cohort: DataFrame, *tie_break: str
) -> DataFrame:
    """Write the outputs of ``prepare_exploratory`` for the given stays and their materialized cohort."""
    cohort = cohort.withColumn(OUTCOME, readmission_yes_no())
    preparation = recipes.EXPLORATORY.fit(cohort)
    out.save(PREPARATION, preparation)
    tables = out.write_all(
        prepared=lambda: _move_target_last(
            preparation.label_coded(cohort, [KEY, OUTCOME]), OUTCOME
        ),
        dummies=lambda: preparation.sparse_features(cohort, [KEY, OUTCOME]),
        feature_names=preparation.feature_names,
        funnel=lambda: selection_funnel(stays, tie_break),
        outliers=lambda: find_outliers(cohort, preparation.scales, IDS),
    )
    return tables[PREPARED]


def prepare_compact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    label_codes: bool = False,
    group_inpatient: bool = False,
    deskew: bool = False,
) -> DataFrame:
    """Write the cohort with three age groups and a diabetes flag. See ``compact_recipe`` for the options.

    The target is a yes/no ``readmitted``, or a 0/1 ``label`` if the other columns are also label-encoded.
    """
    out = JobFolder.open(spark, "prepare_compact", output_dir)
    stays = read_stays(spark, data_dir)
    recipe = recipes.compact_recipe(label_codes, group_inpatient, deskew)
    return _prepare_compact(
        out, stays, select_cohort(stays, in_place=True), recipe, (KEY,)
    )


def prepare_compact_exports(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    *,
    label_codes: bool = False,
    group_inpatient: bool = False,
    deskew: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Run ``prepare_compact`` on CSV exports, loaded as in ``prepare_standard``, keeping both ID columns."""
    out = JobFolder.open(spark, "prepare_compact_exports", output_dir)
    stays = load_exports(out, csv_dir, line_end)
    recipe = recipes.compact_recipe(label_codes, group_inpatient, deskew)
    return _prepare_compact(
        out,
        stays.drop("raw_line"),
        select_cohort(stays, tie_break=["raw_line"]),
        recipe,
        IDS,
    )


def _prepare_compact(
    out: JobFolder,
    stays: DataFrame,
    cohort: DataFrame,
    recipe: Recipe,
    ids: tuple[str, ...],
) -> DataFrame:
    out.report(
        "column_roles", {"numeric": recipe.measures, "categorical": recipe.categories}
    )
    cohort_with_outcome = cohort.withColumn(OUTCOME, readmission_yes_no())
    prepared = _prepare(
        out, cohort_with_outcome, recipe, ids, LABEL if recipe.encoding else OUTCOME
    )
    _report_shapes(out, before=stays, after=prepared)
    return prepared


def prepare_compact_encoded(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``prepare_compact`` with label encoding, binned inpatient visits and log-transformed skewed measures."""
    return prepare_compact(
        spark, data_dir, output_dir, label_codes=True, group_inpatient=True, deskew=True
    )


def label_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the label encodings of ``prepare_tree_features`` as a lookup table, for reuse and decoding."""
    vocabulary = (
        recipes.standard_recipe()
        .fit(read_cohort(spark, data_dir, wide=True))
        .vocabulary
    )
    return JobFolder.open(spark, "label_vocabulary", output_dir).write(
        "levels", vocabulary.levels
    )


def dummy_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the exploratory cohort's dummies, including raw diagnosis codes, and write each stay's active indices."""
    recipe = replace(
        recipes.EXPLORATORY, features=recipes.EXPLORATORY.categories, encoding="dummies"
    )
    cohort = materialize_cohort_for_recipe(spark, data_dir, recipe)
    indicators = recipe.fit(cohort).indicators
    tables = JobFolder.open(spark, "dummy_columns", output_dir).write_all(
        slots=lambda: indicators.slots,
        dummies=lambda: indicators.encode(recipe.clean(cohort, [KEY])),
    )
    return tables["slots"]


def _read_new_stays(
    spark: SparkSession, data_dir: str, *, wide: bool = False
) -> DataFrame:
    return newest_messages(read_table(spark, data_dir, "encounter_feed"), in_place=wide)


def prepare_new_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the tree preprocessing on the cohort, then save and reload it to transform feed stays without refitting."""
    out = JobFolder.open(spark, "prepare_new_stays", output_dir)
    saved_path = out.save(
        PREPARATION, recipes.TREE.fit(read_cohort(spark, data_dir, wide=True))
    )
    return Preparation.load(spark, saved_path).transform(
        _read_new_stays(spark, data_dir, wide=True), [KEY]
    )


def one_hot_new_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map feed stays to the five-feature model's one-hot indices. Levels unseen in the cohort get a null index."""
    recipe = recipes.REDUCED
    slots = recipe.fit(read_cohort(spark, data_dir)).indicators.slots
    JobFolder.open(spark, "one_hot_new_stays", output_dir).write("slots", slots)
    join_keys = ["column_name", "level_text"]
    unpivoted = recipe.clean(_read_new_stays(spark, data_dir), [KEY]).unpivot(
        KEY, None, *join_keys
    )
    return join_lookup(
        unpivoted, slots.select(*join_keys, "slot_no"), join_keys, "left"
    ).select(KEY, *join_keys, "slot_no")
