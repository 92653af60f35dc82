"""Score rows with tree ensembles stored as a node table, whether pretrained or trained by this package.

Each node has a ``model_kind``, ``tree_no``, ``node_no`` (the root is 1, the children of n are 2n and
2n + 1), ``feature_no``, ``threshold`` and ``leaf_value``. Traversal goes right if the row's feature exceeds the
threshold and left otherwise, and stops where the feature is null or the child is missing. Dropping nodes from
the table therefore prunes a tree. Trees without a root are ignored.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stayrisk import limits
from stayrisk.functions.constants import typed_literal
from stayrisk.functions.numeric import sigmoid
from stayrisk.functions.vectors import FEATURES
from stayrisk.kernels.arrays import dense_matrix, matrix_to_list_array
from stayrisk.kernels.tree_walk import PackedTrees
from stayrisk.operators.bounded import collect_small, local_table
from stayrisk.sources.scratch import materialize

FOREST = "forest"
BOOSTED = "boosted"

_NODE_ORDER = ("model_no", "tree_no", "node_no")
_NO_SLOT = -1
_VARIANT_FIELDS = "is_forest boolean, n_trees int"


def index_features(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Map each node's ``feature`` name to its ``feature_no``. Splits on unknown features send every row left."""
    index = (
        F.nullifzero(
            F.array_position(
                typed_literal(list(features), "array<string>"), F.col("feature")
            )
        )
        - 1
    )
    return nodes.withColumns(
        {
            "feature_no": F.when(
                F.col("feature").isNotNull(), F.coalesce(index, F.lit(0))
            ).cast("int"),
            "threshold": F.when(index.isNotNull(), F.col("threshold")),
        }
    )


def _probability(total: Column, variant: Column) -> Column:
    return F.when(
        variant["is_forest"], F.try_divide(total, variant["n_trees"])
    ).otherwise(sigmoid(total))


def _apply_matrix_udf(func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply a matrix-to-matrix function to the dense ``features`` in an Arrow UDF, returning an array column."""
    return F.arrow_udf(
        lambda features: matrix_to_list_array(func(dense_matrix(features))),
        "array<double>",
    )(FEATURES)


def _leaf_values(trees: PackedTrees) -> Column:
    """Return the integer value of the leaf that a row's dense ``features`` reach in each tree."""

    @F.arrow_udf("array<int>")
    def look_up_leaf_values(features: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            trees.value[np.vstack(list(trees.leaves(dense_matrix(features))))]
        )

    return look_up_leaf_values(FEATURES)


def _reached_node_indices(trees: PackedTrees, df: DataFrame) -> pa.ChunkedArray:
    """Return the sorted indices of the terminal nodes reached by at least one row."""

    def find_partition_leaves(batches):
        is_reached = np.zeros(len(trees.value), bool)
        for batch in batches:
            for leaves in trees.leaves(dense_matrix(batch[FEATURES])):
                is_reached[leaves] = True
        yield pa.record_batch({"place": np.flatnonzero(is_reached)})

    return (
        df.select(FEATURES)
        .mapInArrow(find_partition_leaves, "place bigint")
        .distinct()
        .toArrow()["place"]
        .sort()
    )


@dataclass(frozen=True)
class Ensembles:
    """The models in a node table, keyed by the ``by`` columns. Input rows must have a dense ``features`` array.

    Ensembles too large to broadcast are applied in chunks of whole trees.
    """

    nodes: DataFrame
    by: tuple[str, ...] = ("model_kind",)

    def probabilities(
        self,
        df: DataFrame,
        sizes: Sequence[int | None] = (None,),
        totals: Sequence[str] = (),
    ) -> DataFrame:
        """Score each row once per model, replacing its features with the ``by`` columns, ``n_trees`` and ``prob``.

        Forests average their leaf values; other models sum them as log odds. For each of the ``sizes``, a model is
        truncated to the trees with ``tree_no`` below that size. ``totals`` names additional node columns to sum
        over the row's leaves. Everything is computed in a single traversal.
        """
        summed, variants = self._sums_of_variants(df, sizes, totals)
        variant = self._described(variants, _VARIANT_FIELDS)[F.col("_variant")]
        prob = _probability(F.col("_total.leaf_value"), variant)
        keep_cols = df.drop(FEATURES).columns
        sum_arrays = (
            F.slice("_sums", i * len(variants) + 1, len(variants)).alias(name)
            for i, name in enumerate(("leaf_value", *totals))
        )
        # posexplode_outer avoids the optimizer's empty-array filter, which would traverse the trees a second time.
        exploded = summed.select(
            *keep_cols,
            F.posexplode_outer(F.arrays_zip(*sum_arrays)).alias("_variant", "_total"),
        )
        variant_cols = (variant[name].alias(name) for name in (*self.by, "n_trees"))
        total_cols = (F.col("_total")[name].alias(name) for name in totals)
        return exploded.dropna(subset="_variant").select(
            *keep_cols, *variant_cols, prob.alias("prob"), *total_cols
        )

    def probability_lists(self, df: DataFrame, sizes: Sequence[int]) -> DataFrame:
        """Return ``probabilities`` as one ``probs`` array per row, sorted by model and then in ``sizes`` order."""
        summed, variants = self._sums_of_variants(df, sizes, ())
        probs = F.zip_with(
            "_sums", self._described(variants, _VARIANT_FIELDS), _probability
        )
        return summed.select(*df.drop(FEATURES).columns, probs.alias("probs"))

    def pruned_sums(self, df: DataFrame, min_splits: range, depths: range) -> DataFrame:
        """Replace each row's features with its leaf value ``sums`` for every pruning setting, in a single traversal.

        The nodes must belong to one model, and each needs a value and its training ``n_rows``. The sums are ordered by
        the minimum row count required to split a node, then by maximum depth.
        """

        def compute_sums(nodes: pa.Table) -> Column:
            trees = PackedTrees(nodes)
            sizes = nodes["n_rows"].to_numpy()
            return _apply_matrix_udf(
                lambda matrix: trees.pruned_sums(matrix, sizes, min_splits, depths)
            )

        return (
            self._add_up(df, compute_sums, ["n_rows"])
            .drop(FEATURES)
            .withColumnRenamed("_sums", "sums")
        )

    def reached_leaves(self, df: DataFrame) -> DataFrame:
        """Return the leaves reached by any row, with a zero-based ``slot_no`` per model in tree and node order."""
        n_slots = np.zeros(len(self._models), int)
        slot_tables = []
        chunks = self._portions()
        for chunk_filter in chunks:
            nodes = self._collect(self.nodes.filter(chunk_filter))
            leaves = nodes.select(_NODE_ORDER).take(
                _reached_node_indices(PackedTrees(nodes), df)
            )
            model_no = leaves["model_no"].to_numpy()
            slot_no = (
                n_slots[model_no]
                + np.arange(len(leaves))
                - np.searchsorted(model_no, model_no)
            )
            n_slots += np.bincount(model_no, minlength=len(n_slots))
            table = df.sparkSession.createDataFrame(
                leaves.append_column("slot_no", pa.array(slot_no, pa.int32()))
            )
            slot_tables.append(materialize(table) if len(chunks) > 1 else table)

        slots = reduce(DataFrame.union, slot_tables)
        model = self._described(self._models, "model_no int")[F.col("model_no")]
        return slots.select(
            *(model[name].alias(name) for name in self.by),
            "tree_no",
            "node_no",
            "slot_no",
        )

    def leaf_slots(self, df: DataFrame, leaves: DataFrame) -> DataFrame:
        """Return each row once per model, with the sorted ``slots`` of its leaves and the model's ``n_slots``.

        ``leaves`` is the output of ``reached_leaves``; any leaf missing from it is skipped.
        """
        slot_nodes = self.nodes.join(leaves, [*self.by, "tree_no", "node_no"], "left")
        slot_nodes = slot_nodes.withColumn(
            "leaf_value", F.coalesce("slot_no", F.lit(_NO_SLOT))
        )
        n_slots, encoded, chunks = (
            np.zeros(len(self._models), int),
            df,
            self._portions(),
        )
        for chunk_index, chunk_filter in enumerate(chunks):
            nodes = self._collect(slot_nodes.filter(chunk_filter))
            trees = PackedTrees(nodes)
            n_slots += np.bincount(
                nodes["model_no"].to_numpy()[trees.value != _NO_SLOT],
                minlength=len(n_slots),
            )
            spans = (trees.span(model["model_no"]) for model in self._models)
            model_slots = (
                F.array_remove(
                    F.slice("_all", span.start + 1, span.stop - span.start), _NO_SLOT
                )
                for span in spans
            )
            slots = F.array(*model_slots).cast("array<array<int>>")
            slots = (
                F.zip_with("_slots", slots, lambda a, b: F.concat(a, b))
                if chunk_index
                else slots
            )
            encoded = (
                encoded.withColumn("_all", _leaf_values(trees))
                .withColumn("_slots", slots)
                .drop("_all")
            )
            if len(chunks) > 1:
                encoded = materialize(encoded)

        metadata = [
            {**model, "n_slots": count}
            for model, count in zip(self._models, n_slots.tolist())
        ]
        model = self._described(metadata, "n_slots int")[F.col("_model")]
        keep_cols = df.drop(FEATURES).columns
        exploded = encoded.select(
            *keep_cols, F.posexplode_outer("_slots").alias("_model", "slots")
        ).dropna(subset="_model")
        model_cols = (model[name].alias(name) for name in self.by)
        return exploded.select(
            *keep_cols, *model_cols, "slots", model["n_slots"].alias("n_slots")
        )

    @cached_property
    def _models(self) -> list[dict]:
        is_forest = F.every(F.col("model_kind") == FOREST)
        models = self.nodes.groupBy(*self.by).agg(
            is_forest.alias("is_forest"), F.count("*").alias("n_nodes")
        )
        return [
            {**row.asDict(), "model_no": i}
            for i, row in enumerate(sorted(collect_small(models, "tree models")))
        ]

    def _schema(self, extra_fields: str) -> StructType:
        return StructType(
            [*self.nodes.select(*self.by).schema, *StructType.fromDDL(extra_fields)]
        )

    def _described(self, models: list[dict], extra_fields: str) -> Column:
        return typed_literal(models, ArrayType(self._schema(extra_fields)))

    def _portions(self) -> list[Column]:
        """Return filters on ascending ``tree_no`` ranges that split the nodes into chunks within the broadcast limit.

        Trees that share a ``tree_no`` stay in one chunk, and on their own may have up to twice the limit in nodes.
        """
        if sum(model["n_nodes"] for model in self._models) <= limits.BROADCAST_NODES:
            return [F.lit(True)]
        tree_ranges, remaining_capacity = [], 0
        for tree_no, n_nodes in (
            self.nodes.groupBy("tree_no").count().orderBy("tree_no").toLocalIterator()
        ):
            if n_nodes > 2 * limits.BROADCAST_NODES:
                raise ValueError(
                    f"Cannot broadcast the {n_nodes} nodes of tree number {tree_no} at once"
                )
            if n_nodes > remaining_capacity:
                tree_ranges.append([tree_no, tree_no])
                remaining_capacity = limits.BROADCAST_NODES
            tree_ranges[-1][1], remaining_capacity = (
                tree_no,
                remaining_capacity - n_nodes,
            )
        return [F.col("tree_no").between(*bounds) for bounds in tree_ranges]

    def _sums_of_variants(
        self, df: DataFrame, sizes: Sequence[int | None], totals: Sequence[str]
    ) -> tuple[DataFrame, list[dict]]:
        """Return ``df`` with ``_sums`` for each (model, size) variant, and the variants with their ``n_trees``."""
        variants = [(model, size) for model in self._models for size in sizes]
        n_trees = np.zeros(len(variants), int)

        def compute_sums(nodes: pa.Table) -> Column:
            trees = PackedTrees(nodes)
            spans = [trees.span(model["model_no"], size) for model, size in variants]
            n_trees[:] += np.array([span.stop - span.start for span in spans], int)
            terms = list(
                product(
                    [
                        trees.value,
                        *(nodes[name].fill_null(0).to_numpy() for name in totals),
                    ],
                    spans,
                )
            )
            return (
                _apply_matrix_udf(partial(trees.sums, terms=terms))
                if terms
                else typed_literal([], "array<double>")
            )

        summed = self._add_up(df, compute_sums, totals)
        return summed, [
            {**model, "n_trees": count}
            for (model, _), count in zip(variants, n_trees.tolist())
        ]

    def _add_up(
        self,
        df: DataFrame,
        compute_sums: Callable[[pa.Table], Column],
        extra_cols: Sequence[str],
    ) -> DataFrame:
        """Add ``_sums``, the element-wise sum of the arrays that ``compute_sums`` produces for each chunk of nodes."""
        chunks = self._portions()
        for chunk_index, chunk_filter in enumerate(chunks):
            sums = compute_sums(
                self._collect(self.nodes.filter(chunk_filter), extra_cols)
            )
            df = df.withColumn(
                "_sums",
                F.zip_with("_sums", sums, lambda a, b: a + b) if chunk_index else sums,
            )
            if len(chunks) > 1:
                df = materialize(df)
        return df

    def _collect(self, nodes: DataFrame, extra_cols: Sequence[str] = ()) -> pa.Table:
        """Collect and sort one chunk of nodes for broadcast, with the traversal columns and ``extra_cols``."""
        model_ids = local_table(
            nodes.sparkSession, self._models, self._schema("model_no int")
        )
        indexed = nodes.join(F.broadcast(model_ids), list(self.by))
        table = indexed.select(
            *_NODE_ORDER, "feature_no", "threshold", "leaf_value", *extra_cols
        ).toArrow()
        return table.sort_by([(name, "ascending") for name in _NODE_ORDER])
