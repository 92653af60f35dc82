"""Label, dummy and one-hot encoding, all derived from a single table of categorical levels."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.constants import typed_literal
from stayrisk.operators.bounded import materialize_summary
from stayrisk.operators.lookup import look_up_levels
from stayrisk.operators.ordering import with_position
from stayrisk.operators.profiling import level_counts, most_frequent
from stayrisk.sources.scratch import materialize


def indicator_name() -> Column:
    """Build the indicator feature name from ``column_name`` and ``level_text``."""
    return F.concat("column_name", F.lit("_"), "level_text")


class ColumnLevels(NamedTuple):
    """A column's cardinality, and the text and code of its most frequent level."""

    n_levels: int = 0
    top_level: str | None = None
    top_code: int | None = None


@dataclass(frozen=True)
class Vocabulary:
    """The levels observed in categorical columns: ``column_name``, ``level_text``, ``level_code`` and ``n_stays``.

    The table can be any size; it is held in memory only if it is small.
    """

    columns: tuple[str, ...]
    levels: DataFrame
    summary: dict[str, ColumnLevels]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], numeric: Sequence[str] = ()
    ) -> "Vocabulary":
        """Index each column's non-null levels from 0, sorted by code point, or by value for ``numeric`` columns."""
        numeric_value = F.when(
            F.col("column_name").isin(list(numeric)),
            F.col("level_text").try_cast("double"),
        )
        sort_key = F.struct(numeric_value.alias("number"), "level_text")
        # Materialize first: ``materialize_summary`` evaluates its input twice if it has many rows or an oversized row.
        indexed = with_position(
            materialize_summary(materialize(level_counts(df, columns))),
            ["column_name"],
            sort_key,
        )
        code = F.col("position").cast("int").alias("level_code")
        return cls.of(
            indexed.select(
                "column_name", "level_text", code, F.col("n_rows").alias("n_stays")
            ),
            columns,
        )

    @classmethod
    def of(cls, levels: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Build a vocabulary from an existing table of levels."""
        levels = materialize_summary(levels)
        stats = levels.groupBy("column_name").agg(
            F.count("*"),
            most_frequent("level_text", "n_stays"),
            most_frequent("level_code", "n_stays"),
        )
        summaries = {name: ColumnLevels(*values) for name, *values in stats.collect()}
        return cls(
            tuple(columns),
            levels,
            {name: summaries.get(name, ColumnLevels()) for name in columns},
        )

    def label_encode(self, df: DataFrame) -> DataFrame:
        """Replace levels with their codes. Unseen levels get the column's next unused code; nulls are preserved."""
        unseen_codes = {name: self.summary[name].n_levels for name in self.columns}
        return look_up_levels(df, self.columns, self.levels, "level_code", unseen_codes)

    def one_hot(self) -> "Indicators":
        """Build one indicator per level, preserving the column order."""
        return self._indicators(
            self.columns, self.levels, F.col("level_code"), dropped=0
        )

    def dummies(self) -> "Indicators":
        """Build one indicator per level except each column's most frequent, with columns sorted by name."""
        code = F.col("level_code")
        top_code = _lookup_by_column_name(
            {name: c.top_code for name, c in self.summary.items()}
        )
        index = code - (code > top_code).cast("int")
        return self._indicators(
            tuple(sorted(self.columns)),
            self.levels.filter(code != top_code),
            index,
            dropped=1,
        )

    def _indicators(
        self, columns: tuple[str, ...], levels: DataFrame, index: Column, dropped: int
    ) -> "Indicators":
        *offsets, width = accumulate(
            (max(self.summary[name].n_levels - dropped, 0) for name in columns),
            initial=0,
        )
        slots = levels.select(
            "column_name",
            "level_text",
            indicator_name().alias("feature"),
            (_lookup_by_column_name(dict(zip(columns, offsets))) + index).alias(
                "slot_no"
            ),
            F.col("n_stays").alias("n_ones"),
        )
        return Indicators(columns, materialize_summary(slots), width)


@dataclass(frozen=True)
class Indicators:
    """An index of binary features: ``column_name``, ``level_text``, ``feature``, ``slot_no`` and ``n_ones``."""

    columns: tuple[str, ...]
    slots: DataFrame
    width: int

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace categorical columns with ``slots``, the sorted active indices, skipping null and unseen levels."""
        encoded = look_up_levels(df, self.columns, self.slots, "slot_no")
        slots_sql = ", ".join(f"coalesce(`{name}`, -1)" for name in self.columns)
        return encoded.withColumn(
            "slots", F.expr(f"array_remove(array({slots_sql}), -1)")
        ).drop(*self.columns)


def _lookup_by_column_name(values_by_column: dict[str, int | None]) -> Column:
    return typed_literal(values_by_column, "map<string,int>")[F.col("column_name")]
