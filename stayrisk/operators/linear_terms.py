"""Score stays with logistic regression models stored as a table of terms."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.constants import typed_literal
from stayrisk.functions.numeric import predicted_class, sigmoid
from stayrisk.functions.recodes import diagnosis_group
from stayrisk.operators.bounded import collect_small, materialize_summary
from stayrisk.operators.lookup import look_up_levels
from stayrisk.schema import MEASURES, STAY_COLUMNS

INTERCEPT = "intercept"
LOG_ODDS = "log_odds"

_PRIMARY_GROUP = "diag_1_group"


@dataclass(frozen=True)
class LinearTerms:
    """Coefficients of several models, combined so that all models share a single lookup per column.

    ``slopes`` holds each model's intercept and its coefficients for the numeric measures. ``levels`` holds the
    ``coefficients`` of all models for each ``column_name`` and ``level_text``.
    """

    models: list[str]
    slopes: list[list[float]]
    level_columns: list[str]
    levels: DataFrame

    @classmethod
    def from_table(cls, terms: DataFrame) -> "LinearTerms":
        """Load models from a term table. Duplicate terms are summed, and terms for unknown features are ignored."""
        feature = F.col("feature")
        level = F.col("level_text")

        def sum_coefs(condition: Column) -> Column:
            return F.sum(F.when(condition, F.col("coefficient")).otherwise(0.0))

        is_categorical = level.isNotNull() & feature.isin(*STAY_COLUMNS, _PRIMARY_GROUP)
        slopes = F.array(
            sum_coefs(feature == INTERCEPT),
            *(sum_coefs((feature == name) & level.isNull()) for name in MEASURES),
        )
        per_model = terms.groupBy("model_name").agg(
            slopes, F.collect_set(F.when(is_categorical, feature))
        )
        models = sorted(collect_small(per_model, "linear models"))
        coefficients = F.array(
            *(sum_coefs(F.col("model_name") == name) for name, _, _ in models)
        ).cast("array<double>")
        levels = terms.filter(is_categorical).groupBy(
            feature.alias("column_name"), level
        )
        return cls(
            models=[name for name, _, _ in models],
            slopes=[values for _, values, _ in models],
            level_columns=sorted(
                {name for _, _, columns in models for name in columns}
            ),
            levels=materialize_summary(levels.agg(coefficients.alias("coefficients"))),
        )

    def log_odds(self, stays: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Return ``keep_cols`` and a ``log_odds`` array with one element per model. Null values contribute zero."""
        numeric_features = F.array(
            F.lit(1.0), *(F.coalesce(name, F.lit(0.0)) for name in MEASURES)
        ).alias("_numbers")
        inputs = stays.select(
            F.struct(*keep_cols).alias("_kept"),
            numeric_features,
            *map(_level_column, self.level_columns),
        )
        with_coefficients = look_up_levels(
            inputs, self.level_columns, self.levels, "coefficients"
        )
        sums = F.array(*map(self._sum_of_terms, range(len(self.models)))).cast(
            "array<double>"
        )
        return with_coefficients.select("_kept.*", sums.alias(LOG_ODDS))

    def _sum_of_terms(self, model_index: int) -> Column:
        terms = [
            f"double('{slope!r}') * _numbers[{i}]"
            for i, slope in enumerate(self.slopes[model_index])
        ]
        return F.expr(
            " + ".join(
                terms
                + [
                    f"coalesce({name}[{model_index}], 0D)"
                    for name in self.level_columns
                ]
            )
        )

    def predictions(self, log_odds: DataFrame) -> DataFrame:
        """Explode ``log_odds`` into one row per input row and model, with ``prob`` and ``prediction``."""
        keep_cols = log_odds.drop(LOG_ODDS).columns
        name = typed_literal(self.models, "array<string>")[F.col("_model")]
        prob = sigmoid(F.col("_sum"))
        exploded = log_odds.select(
            *keep_cols, F.posexplode_outer(LOG_ODDS).alias("_model", "_sum")
        ).dropna(subset="_model")
        return exploded.select(
            name.alias("model_name"),
            *keep_cols,
            prob.alias("prob"),
            predicted_class(prob).alias("prediction"),
        )


def _level_column(name: str) -> Column:
    return (
        diagnosis_group(F.col("diag_1"))
        if name == _PRIMARY_GROUP
        else F.col(name).cast("string")
    ).alias(name)
