"""Feature preprocessing for raw stays: ``Recipe`` configures the steps and ``Preparation`` holds the fitted state."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.concurrency import run_concurrently
from stayrisk.functions import recodes
from stayrisk.functions.numeric import boxcox1p
from stayrisk.functions.vectors import FEATURES, assemble_sparse_row
from stayrisk.operators.bounded import local_table
from stayrisk.operators.boxcox import fit_boxcox
from stayrisk.operators.distributions import (
    apply_boxcox_to_frequencies,
    moments_from_frequencies,
    value_frequencies,
)
from stayrisk.operators.encoding import Indicators, Vocabulary, indicator_name
from stayrisk.operators.profiling import stack_columns
from stayrisk.operators.scaling import Moments, fit_moments, skewed_columns
from stayrisk.schema import (
    CODES,
    DIAGNOSES,
    DIAGNOSIS_GROUPS,
    DISCHARGE,
    LAB_RESULTS,
    MEASURES,
)
from stayrisk.sources import files
from stayrisk.sources.scratch import write_and_read

# Recoders that a recipe can use to replace a column with a coarser grouping.
COARSE_RECODERS = {
    "race": recodes.race_group,
    "age": recodes.age_group,
    DISCHARGE: recodes.discharge_group,
    "admission_source_id": recodes.admission_group,
    "medical_specialty": recodes.specialty_group,
    "number_emergency": recodes.emergency_group,
    "number_inpatient": recodes.inpatient_group,
    **{name: partial(recodes.merged_lab_result, name) for name in LAB_RESULTS},
}

# Fill values for null measures and null categories in tree model input.
_NULL_MEASURE = 0
_NULL_CODE = -1


@dataclass(frozen=True)
class Recipe:
    """Configuration for transforming stays into features.

    features: ordered output columns, chosen from stay columns, diagnosis groups and ``diabetic``.
    filled: columns whose unknown marker is replaced with the level 'Missing'.
    coarsened: columns recoded with ``COARSE_RECODERS``.
    deskew: the transform applied to skewed measures.
    standardize: whether measures are then scaled to zero mean and unit standard deviation.
    encoding: label encoding, dummy encoding (drops the most frequent level), or one-hot encoding (includes measures).
    left_as_text: categorical columns excluded from encoding.
    diabetes_group: the diagnosis group assigned to diabetes codes.
    """

    features: tuple[str, ...]
    filled: tuple[str, ...] = ()
    coarsened: tuple[str, ...] = ()
    deskew: Literal["boxcox", "log"] | None = None
    standardize: bool = False
    encoding: Literal["labels", "dummies", "one_hot"] | None = None
    left_as_text: tuple[str, ...] = ()
    diabetes_group: str = recodes.DIABETES_GROUP

    @property
    def measures(self) -> tuple[str, ...]:
        """The features that remain numeric."""
        if self.encoding == "one_hot":
            return ()
        return tuple(
            name
            for name in self.features
            if name in MEASURES and name not in self.coarsened
        )

    @property
    def categories(self) -> tuple[str, ...]:
        """The features treated as categorical strings."""
        return tuple(name for name in self.features if name not in self.measures)

    @property
    def encoded(self) -> tuple[str, ...]:
        """The categorical features included in the fitted vocabulary."""
        return (
            tuple(name for name in self.categories if name not in self.left_as_text)
            if self.encoding
            else ()
        )

    @property
    def inputs(self) -> tuple[str, ...]:
        """The source columns that the features are derived from."""
        source_cols = (
            DIAGNOSES if name == "diabetic" else [name.removesuffix("_group")]
            for name in self.features
        )
        return tuple(dict.fromkeys(chain.from_iterable(source_cols)))

    def clean(self, stays_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Apply the steps that need no fitting, and return ``keep_cols`` and the features."""
        return stays_df.select(*keep_cols, *map(self._cleaned, self.features))

    def _cleaned(self, name: str) -> str | Column:
        if name in DIAGNOSIS_GROUPS:
            return recodes.diagnosis_group(
                F.col(name.removesuffix("_group")), self.diabetes_group
            ).alias(name)
        if name == "diabetic":
            return recodes.diabetic_flag().alias(name)
        if name in self.coarsened:
            return COARSE_RECODERS[name]().alias(name)
        if name in self.filled:
            return recodes.fill_unknown(F.col(name)).alias(name)
        if name in CODES + MEASURES and name not in self.measures:
            return F.col(name).cast("string")
        return name

    def fit(self, stays_df: DataFrame) -> "Preparation":
        """Fit the exponents, scales and vocabulary in one pass over the measures and one over the categories."""
        cleaned_df = self.clean(stays_df)
        (exponents, scales), vocabulary = run_concurrently(
            stays_df.sparkSession,
            lambda: self._fit_measures(cleaned_df),
            lambda: (
                Vocabulary.fit(cleaned_df, self.encoded, numeric=MEASURES)
                if self.encoded
                else None
            ),
        )
        return Preparation(self, exponents, scales, vocabulary)

    def _fit_measures(
        self, cleaned_df: DataFrame
    ) -> tuple[dict[str, float], dict[str, Moments]]:
        if not self.deskew:
            return {}, (
                fit_moments(cleaned_df, self.measures) if self.standardize else {}
            )
        frequencies_df = value_frequencies(cleaned_df, self.measures)
        skewed_cols = skewed_columns(
            moments_from_frequencies(frequencies_df, self.measures)
        )
        exponents = dict.fromkeys(skewed_cols, 0.0)
        if self.deskew == "boxcox":
            exponents = {
                name: fit.exponent
                for name, fit in fit_boxcox(frequencies_df, skewed_cols).items()
            }
        scales = (
            moments_from_frequencies(
                apply_boxcox_to_frequencies(frequencies_df, exponents), self.measures
            )
            if self.standardize
            else {}
        )
        return exponents, scales


@dataclass(frozen=True)
class Preparation:
    """A fitted recipe. Transforms are row-wise, so new stays are processed independently of each other.

    ``exponents`` maps each de-skewed measure to its Box-Cox exponent; 0 is the log transform.
    """

    recipe: Recipe
    exponents: dict[str, float]
    scales: dict[str, Moments]
    vocabulary: Vocabulary | None

    @cached_property
    def indicators(self) -> Indicators:
        """The dummy or one-hot indicator slots."""
        return (
            self.vocabulary.one_hot()
            if self.recipe.encoding == "one_hot"
            else self.vocabulary.dummies()
        )

    @property
    def width(self) -> int:
        """The size of the vectors produced by ``sparse_features``."""
        return len(self.recipe.measures) + self.indicators.width

    def readable(self, stays_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return the transformed measures and the unencoded categories."""
        df = self.recipe.clean(stays_df, keep_cols)
        if self.recipe.deskew:
            df = df.withColumns(
                {name: F.col(name).cast("double") for name in self.recipe.measures}
            )
        deskew_exprs = {
            name: boxcox1p(F.col(name), exponent)
            for name, exponent in self.exponents.items()
        }
        scale_exprs = {
            name: scale.standardize(F.col(name)) for name, scale in self.scales.items()
        }
        return df.withColumns(deskew_exprs).withColumns(scale_exprs)

    def label_coded(
        self, stays_df: DataFrame, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the transformed measures and the label-encoded categories."""
        return self.vocabulary.label_encode(self.readable(stays_df, keep_cols))

    def dense_features(
        self, stays_df: DataFrame, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Assemble the ``label_coded`` output into a ``features`` array with nulls filled, for tree models.

        Single precision keeps rounding noise in the fitted scales from moving a value across a split.
        """
        fill_values = dict.fromkeys(self.recipe.features, _NULL_CODE) | dict.fromkeys(
            self.recipe.measures, _NULL_MEASURE
        )
        values_sql = ", ".join(
            f"float(coalesce({name}, {fill_value}))"
            for name, fill_value in fill_values.items()
        )
        return self.label_coded(stays_df, keep_cols).selectExpr(
            *keep_cols, f"array({values_sql}) AS {FEATURES}"
        )

    def sparse_features(
        self, stays_df: DataFrame, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Assemble the measures (null as 0), then the indicators, into a sparse ``features`` vector for linear models."""
        features = assemble_sparse_row(
            [F.col(name) for name in self.recipe.measures], F.col("slots")
        )
        return self.indicators.encode(self.readable(stays_df, keep_cols)).select(
            *keep_cols, features.alias(FEATURES)
        )

    def transform(
        self, stays_df: DataFrame, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Transform stays into the output format that matches the recipe's encoding."""
        transform_fn = {None: self.readable, "labels": self.label_coded}.get(
            self.recipe.encoding, self.sparse_features
        )
        return transform_fn(stays_df, keep_cols)

    def features(self, stays_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Build the model input: ``dense_features`` for label encoding, otherwise ``sparse_features``."""
        transform_fn = (
            self.dense_features
            if self.recipe.encoding == "labels"
            else self.sparse_features
        )
        return transform_fn(stays_df, keep_cols)

    def feature_names(self) -> DataFrame:
        """Map each ``feature_no`` of ``sparse_features`` to its ``column_name`` and ``feature``."""
        slots_df = self.indicators.slots
        measures = self.recipe.measures
        measure_rows = [
            {"column_name": name, "feature": name, "feature_no": index}
            for index, name in enumerate(measures)
        ]
        indicators_df = slots_df.select(
            "column_name",
            "feature",
            (F.col("slot_no") + len(measures)).alias("feature_no"),
        )
        return local_table(
            slots_df.sparkSession, measure_rows, indicators_df.schema
        ).unionByName(indicators_df)

    def long_dummies(self, train_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Unpivot the stays used for fitting to long format, with one row per measure and per dummy equal to 1."""
        df = self.readable(train_df, keep_cols)
        measures_df = df.unpivot(
            list(keep_cols), list(self.recipe.measures), "column_name", "feature_value"
        )
        non_reference_levels = {
            name: F.nullif(name, F.lit(levels.top_level))
            for name, levels in self.vocabulary.summary.items()
        }
        dummies_df = stack_columns(
            df.withColumns(non_reference_levels),
            self.recipe.encoded,
            "level_text",
            "string",
            keep_cols,
        )
        return measures_df.withColumn("feature", F.col("column_name")).unionByName(
            dummies_df.select(
                *keep_cols,
                "column_name",
                indicator_name().alias("feature"),
                F.lit(1.0).alias("feature_value"),
            )
        )

    def save(self, path: str) -> None:
        """Save the recipe, exponents and scales as JSON and the vocabulary levels as a table."""
        metadata = {
            "recipe": asdict(self.recipe),
            "exponents": self.exponents,
            "scales": {name: scale._asdict() for name, scale in self.scales.items()},
        }
        files.write_json(SparkSession.active(), f"{path}/preparation.json", metadata)
        if self.vocabulary:
            write_and_read(self.vocabulary.levels, f"{path}/levels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        """Load a preparation written by ``save``."""
        metadata = files.read_json(spark, f"{path}/preparation.json")
        recipe = Recipe(
            **{
                name: tuple(v) if isinstance(v, list) else v
                for name, v in metadata["recipe"].items()
            }
        )
        scales = {name: Moments(**scale) for name, scale in metadata["scales"].items()}
        vocabulary = (
            Vocabulary.of(spark.read.parquet(f"{path}/levels"), recipe.encoded)
            if recipe.encoded
            else None
        )
        return cls(recipe, metadata["exponents"], scales, vocabulary)
