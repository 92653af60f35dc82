"""Resample a corpus to target token proportions by iterative proportional fitting (raking; Deming and Stephan 1940).

A *cell* is a combination of levels, such as one source, language and topic, and has its own sampling rate. For each
dimension in turn, the rates of a level's cells are scaled so that its expected token count matches its target. This
repeats until convergence. Raking uses per-cell token totals, so the corpus is read once to count and once to sample.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.draws import DEFAULT_SEED, random_fraction
from stayrisk.llm.corpus import document_key_columns, store, unpack_row, pack_row
from stayrisk.llm.skew import skew_join
from stayrisk.operators.bounded import is_small, local_table

log = logging.getLogger(__name__)

UNKNOWN = "unknown"

_MAX_WEIGHT = 1e100


@dataclass(frozen=True)
class Mixture:
    """Configuration for the target token distribution.

    ``targets`` maps a dimension to the relative weights of its levels. Unlisted levels get zero weight, and levels
    missing from the corpus are ignored. A dimension without targets weights its levels by token count raised to the
    power ``smoothing``, which upweights small levels. The output contains ``token_share`` of the corpus's tokens, and
    each document's expected number of copies is capped at ``max_epochs``. If the targets cannot all be met, later
    dimensions take precedence, and a level with too few tokens is sampled at the maximum rate.
    """

    dimensions: Sequence[str] = ("topic", "lang", "source")
    targets: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    smoothing: float = 0.7
    token_share: float = 0.5
    max_epochs: float = 1.0
    tolerance: float = 1e-6
    max_sweeps: int = 1000
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not self.dimensions or not set(self.targets) <= set(self.dimensions):
            raise ValueError(
                "There must be a dimension, and every target must belong to one"
            )
        weights = [
            weight for levels in self.targets.values() for weight in levels.values()
        ]
        if min(weights, default=0) < 0 or min(self.token_share, self.max_epochs) <= 0:
            raise ValueError(
                "Weights must not be negative, and token_share and max_epochs must be positive"
            )

    def named_weights(self, dimension: str) -> dict[str, float]:
        """Return the weights of a dimension that has explicit targets, with its levels cast to strings."""
        return {
            str(level): float(weight)
            for level, weight in self.targets[dimension].items()
        }


DEFAULT_MIXTURE = Mixture()


def assign_sampling_rates(
    docs: DataFrame, mixture: Mixture = DEFAULT_MIXTURE
) -> DataFrame:
    """Assign a sampling rate to each document. Requires ``n_tokens`` and the mixture's dimensions as columns.

    Returns all input rows and columns plus ``rate`` (expected copies; a probability unless ``max_epochs`` is above 1)
    and the sampled ``n_copies``, which overwrite input columns of the same names. Sampling uses a seeded hash of id
    and text, so it is reproducible on any cluster, and duplicate rows get the same random value.

    Null levels are treated as ``UNKNOWN``, and null or negative token counts as 0. A cell with no tokens gets a rate
    of 0. Empty input returns no rows.
    """
    levels = {
        _level_column_name(dim_idx): F.coalesce(
            F.col(name).cast("string"), F.lit(UNKNOWN)
        )
        for dim_idx, name in enumerate(mixture.dimensions)
    }
    keyed_df = docs.select(
        pack_row(),
        *(level.alias(name) for name, level in levels.items()),
        F.greatest("n_tokens", F.lit(0)).alias("tokens"),
        random_fraction(
            F.struct(*document_key_columns()), "mixing", mixture.seed
        ).alias("lot"),
    )
    cells = store(
        keyed_df.groupBy(*levels).agg(
            F.sum("tokens").alias("tokens"), F.count("*").alias("n_rows")
        )
    )
    rates_df = rake(cells.filter(F.col("tokens") > 0), mixture).select(
        *levels, "n_rows", "rate"
    )
    rate = F.coalesce("rate", F.lit(0.0))
    joined_df = skew_join(
        keyed_df, rates_df, list(levels), "n_rows", F.col("lot"), "left"
    )
    return unpack_row(
        joined_df, rate=rate, n_copies=F.ceil(rate - F.col("lot")).cast("int")
    )


def mix_documents(docs: DataFrame, mixture: Mixture = DEFAULT_MIXTURE) -> DataFrame:
    """Repeat each row from ``assign_sampling_rates`` ``n_copies`` times, numbering the copies from 1 in ``epoch``."""
    sampled_df = assign_sampling_rates(docs, mixture).filter(F.col("n_copies") > 0)
    return sampled_df.withColumn("epoch", F.explode(F.sequence(F.lit(1), "n_copies")))


def rake(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a sampling ``rate`` to cells that have columns ``level0``, ``level1``, ... and positive ``tokens``.

    Small tables are raked in driver memory and larger ones with Spark jobs; both produce the same rates.
    """
    raked_df, max_delta = (_rake_in_memory if is_small(cells) else _rake_distributed)(
        cells, mixture
    )
    if max_delta > mixture.tolerance:
        log.warning(
            "Rates still moved by %.2g in the last sweep; the targets may be out of reach",
            max_delta,
        )
    return raked_df


def _level_column_name(number: int) -> str:
    return f"level{number}"


def _cell_key(mixture: Mixture) -> Column:
    return F.struct(*map(_level_column_name, range(len(mixture.dimensions))))


def _targets_in_memory(
    levels: pa.DictionaryArray, tokens: np.ndarray, dimension: str, mixture: Mixture
) -> np.ndarray:
    """Return the target token count of each cell's level in the given dimension."""
    codes = levels.indices.to_numpy()
    if dimension in mixture.targets:
        weights = mixture.named_weights(dimension)
        level_weights = np.array(
            [weights.get(level, 0.0) for level in levels.dictionary.to_pylist()]
        )
    else:
        level_weights = np.bincount(codes, tokens) ** mixture.smoothing
    return (
        level_weights[codes]
        * mixture.token_share
        * tokens.sum()
        / (level_weights.sum() or 1.0)
    )


def _rake_in_memory(cells: DataFrame, mixture: Mixture) -> tuple[DataFrame, float]:
    dim_indices = range(len(mixture.dimensions))
    table = cells.toArrow().sort_by(
        [(_level_column_name(dim_idx), "ascending") for dim_idx in dim_indices]
    )
    tokens = table["tokens"].to_numpy()
    weights = np.full(len(table), float(mixture.token_share))
    levels = [
        table[_level_column_name(dim_idx)].combine_chunks().dictionary_encode()
        for dim_idx in dim_indices
    ]
    codes = [level.indices.to_numpy() for level in levels]
    targets = [
        _targets_in_memory(level, tokens, name, mixture)
        for level, name in zip(levels, mixture.dimensions)
    ]
    rates = np.minimum(weights, mixture.max_epochs)
    max_delta = np.inf
    for _ in range(mixture.max_sweeps):
        prev_rates = rates
        for code, target in zip(codes, targets):
            marginals = np.bincount(code, tokens * rates)[code]
            scaled = np.divide(
                weights * target,
                marginals,
                out=np.zeros(len(table)),
                where=marginals > 0,
            )
            weights = np.minimum(scaled, _MAX_WEIGHT)
            rates = np.minimum(weights, mixture.max_epochs)
        if (
            max_delta := np.abs(rates - prev_rates).max(initial=0)
        ) <= mixture.tolerance:
            break
    return (
        cells.sparkSession.createDataFrame(
            table.append_column("rate", pa.array(rates))
        ),
        max_delta,
    )


def _with_targets(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``target0``, ``target1``, ...: the target token count for each of a cell's levels."""
    token_budget = mixture.token_share * cells.agg(F.sum("tokens")).first()[0]
    result_df = cells
    for dim_idx, dimension in enumerate(mixture.dimensions):
        level_col, smoothed = _level_column_name(dim_idx), F.pow(
            F.sum("tokens"), mixture.smoothing
        )
        levels_df = cells.groupBy(level_col).agg(
            smoothed.alias("wish"), F.count("*").alias("n_cells")
        )
        if dimension in mixture.targets:
            records = (
                {level_col: name, "wish": weight}
                for name, weight in mixture.named_weights(dimension).items()
            )
            weights_df = local_table(
                cells.sparkSession, records, f"{level_col} string, wish double"
            )
            levels_df = levels_df.drop("wish").join(
                F.broadcast(weights_df), level_col, "left"
            )
        target = (
            F.zeroifnull("wish")
            * token_budget
            / (levels_df.agg(F.sum("wish")).first()[0] or 1.0)
        )
        targets_df = levels_df.select(
            level_col, "n_cells", target.alias(f"target{dim_idx}")
        )
        result_df = skew_join(
            result_df, targets_df, [level_col], "n_cells", _cell_key(mixture)
        ).drop("n_cells")
    return store(result_df)


def _rake_distributed(cells: DataFrame, mixture: Mixture) -> tuple[DataFrame, float]:
    rate = F.least("weight", F.lit(mixture.max_epochs))
    max_delta = np.inf
    cells = _with_targets(cells, mixture).withColumn(
        "weight", F.lit(float(mixture.token_share))
    )
    for _ in range(mixture.max_sweeps):
        cells = cells.withColumn("before", rate)
        for dim_idx in range(len(mixture.dimensions)):
            agg_exprs = F.sum(F.col("tokens") * rate).alias("reached"), F.count(
                "*"
            ).alias("n_cells")
            marginals_df = cells.groupBy(_level_column_name(dim_idx)).agg(*agg_exprs)
            scaled = F.zeroifnull(
                F.try_divide(F.col("weight") * F.col(f"target{dim_idx}"), "reached")
            )
            joined_df = skew_join(
                cells,
                marginals_df,
                [_level_column_name(dim_idx)],
                "n_cells",
                _cell_key(mixture),
            )
            cells = store(
                joined_df.withColumn(
                    "weight", F.least(scaled, F.lit(_MAX_WEIGHT))
                ).select(*cells.columns)
            )
        if (
            max_delta := cells.agg(F.max(F.abs(rate - F.col("before")))).first()[0]
        ) <= mixture.tolerance:
            break
    return cells.withColumn("rate", rate), max_delta
