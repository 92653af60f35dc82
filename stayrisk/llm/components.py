"""Distributed connected components using alternating star contractions (Kiveris et al. 2014)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.corpus import store
from stayrisk.llm.kernels.hamming import star_forest
from stayrisk.llm.skew import skew_join

EDGE_SCHEMA = "node bigint, root bigint"
MAX_EDGES_IN_MEMORY = 2**21


def contract_edges(
    edge_batches: Iterable[np.ndarray], batch_size: int = MAX_EDGES_IN_MEMORY
) -> Iterator[pa.RecordBatch]:
    """Contract about ``batch_size`` edges at a time into ``EDGE_SCHEMA`` batches with the same connectivity."""

    def build_forest_batch(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(star_forest(np.concatenate(edge_arrays)).T), ["node", "root"]
        )

    pending, n_pending = [], 0
    for edges in edge_batches:
        pending.append(edges)
        n_pending += len(edges)
        if n_pending >= batch_size:
            yield build_forest_batch(pending)
            pending, n_pending = [], 0
    if n_pending:
        yield build_forest_batch(pending)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges`` must match ``EDGE_SCHEMA`` with ``root < node``. Each iteration contracts edges within partitions and
    then repoints them to their root's root. The number of iterations is logarithmic in the component size.
    Edges are partitioned by their larger endpoint and joins are salted, so a giant component does not cause task skew.
    """
    while True:
        edges = store(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        endpoints = edges.unionByName(
            edges.select(F.col("root").alias("node")), allowMissingColumns=True
        )
        unconverged = store(
            endpoints.groupBy("node")
            .agg(F.min("root").alias("above"), F.count("*").alias("n_links"))
            .filter(F.col("above").isNotNull() & (F.col("n_links") > 1))
            .withColumnRenamed("node", "root")
        )
        if unconverged.isEmpty():
            return edges
        with_parents = skew_join(
            edges, unconverged, ["root"], "n_links", F.col("node"), "left"
        )
        edges = with_parents.select("node", F.coalesce("above", "root").alias("root"))


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(_batch_edges_by_node(batches))


def _batch_edges_by_node(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch edges already sorted by node so that each node's edges are in a single batch."""
    remainder = np.empty((0, 2), np.int64)
    for batch in batches:
        edges = np.concatenate([remainder, np.column_stack(batch.columns)])
        complete, remainder = np.split(
            edges, [np.searchsorted(edges[:, 0], edges[-1, 0])]
        )
        yield complete
    yield remainder
