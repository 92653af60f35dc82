"""Map the levels of multiple categorical columns to values from a single long-format lookup table."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from stayrisk import limits
from stayrisk.functions.constants import typed_literal
from stayrisk.operators.bounded import join_lookup, materialize_summary

# Spark map lookups are linear scans, so above this size the levels are hash-bucketed into several maps.
_LEVELS_PER_MAP = 6


def look_up_levels(
    df: DataFrame,
    columns: Sequence[str],
    lookup: DataFrame,
    value_col: str,
    defaults: Mapping[str, int] | None = None,
) -> DataFrame:
    """Replace each categorical column with the ``value_col`` matching its ``column_name`` and ``level_text``.

    Low-cardinality columns use literal maps in a single projection. The rest use a broadcast or salted join,
    depending on size. Unmatched levels become null unless ``defaults`` gives a value per column; nulls are preserved.
    """

    def apply_default(name: str, value: Column) -> Column:
        if defaults:
            value = F.when(
                F.col(name).isNotNull(), F.coalesce(value, F.lit(defaults[name]))
            )
        return value.alias(name)

    lookup = materialize_summary(lookup)
    inlined = _collect_inline_levels(lookup, columns, value_col)
    map_type = MapType(StringType(), lookup.schema[value_col].dataType)
    result = df
    for name in columns:
        if name not in inlined:
            levels = (
                lookup.filter(F.col("column_name") == name)
                .select("level_text", value_col)
                .toDF(name, "_found")
            )
            joined = join_lookup(result, levels, [name], "left")
            result = joined.withColumn(name, apply_default(name, F.col("_found"))).drop(
                "_found"
            )
    literals = {
        name: apply_default(name, _lookup_in_literal_map(name, levels, map_type))
        for name, levels in inlined.items()
    }
    return result.select(*(literals.get(name, name) for name in df.columns))


def _collect_inline_levels(
    lookup: DataFrame, columns: Sequence[str], value_col: str
) -> dict[str, list[list]]:
    """Collect [level, value, level hash] entries for each column with at most ``limits.INLINE_LEVELS`` levels."""
    if not lookup.isLocal():
        cardinalities = dict(
            lookup.filter(F.col("column_name").isin(*columns))
            .groupBy("column_name")
            .count()
            .collect()
        )
        columns = [
            name
            for name in columns
            if cardinalities.get(name, 0) <= limits.INLINE_LEVELS
        ]
        lookup = lookup.filter(F.col("column_name").isin(columns))
    levels = defaultdict(list)
    for name, *entry in lookup.select(
        "column_name", "level_text", value_col, F.hash("level_text")
    ).collect():
        levels[name].append(entry)
    return {
        name: levels[name]
        for name in columns
        if len(levels[name]) <= limits.INLINE_LEVELS
    }


def _lookup_in_literal_map(name: str, levels: list[list], map_type: MapType) -> Column:
    maps = [{} for _ in range(max(math.ceil(len(levels) / _LEVELS_PER_MAP), 1))]
    for level, value, level_hash in levels:
        maps[level_hash % len(maps)][level] = value
    bucket_index = F.expr(f"pmod(hash(`{name}`), {len(maps)})") if len(maps) > 1 else 0
    return F.get(typed_literal(maps, ArrayType(map_type)), bucket_index)[F.col(name)]
