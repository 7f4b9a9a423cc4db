"""Analyses of dense weight snapshots taken during training.

A snapshot row holds a whole model (one weight per index), so per-snapshot
statistics are array functions within the row, and comparisons between snapshots look
the weights up by position within the row.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparsvm import config
from sparsvm.plans.blocks import Pass, example_blocks, objective, pass_over, role
from sparsvm.session import BROADCAST_LIMIT_BYTES


def snapshot_sparsity(snaps: DataFrame) -> DataFrame:
    w = F.col("weights")
    length = F.size(w)
    zeros = F.size(F.filter(w, lambda x: x == 0.0))
    return snaps.select(
        "snapshot_id",
        length.alias("length"),
        zeros.alias("zeros"),
        ((length - zeros) / length).alias("nonzero_share"),
        F.sqrt(F.aggregate(w, F.lit(0.0), lambda a, x: a + x * x)).alias("l2"),
        F.array_max(F.transform(w, lambda x: F.abs(x))).alias("max_abs"),
    )


def top_weighted_features(snaps: DataFrame, k: int = 10) -> DataFrame:
    """Per snapshot, positions 1.. ranked by |weight| descending, ties to the smaller position."""
    ranked = F.slice(
        F.array_sort(
            F.filter(
                F.transform("weights", lambda x, i: F.struct((-F.abs(x)).alias("k"), i.alias("idx"), x.alias("weight"))),
                lambda e: e["idx"] > 0,
            )
        ),
        1,
        k,
    )
    return snaps.select("snapshot_id", F.posexplode(ranked).alias("pos", "e")).select(
        "snapshot_id", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.idx").cast("int").alias("idx"), F.col("e.weight").alias("weight"),
    )


def snapshot_drift(snaps: DataFrame) -> DataFrame:
    """Euclidean distance between consecutive snapshots of each run.

    The ordering window runs over the snapshot keys only; weights join in by
    snapshot id afterwards, so no whole run of models is buffered in one task.
    """
    keys = snaps.select("run_id", "snapshot_id", "epoch")
    order = Window.partitionBy("run_id").orderBy("epoch", "snapshot_id")
    pairs = keys.select(
        "run_id",
        F.lag("snapshot_id").over(order).alias("from_snapshot"),
        F.lag("epoch").over(order).alias("from_epoch"),
        F.col("snapshot_id").alias("to_snapshot"),
        F.col("epoch").alias("to_epoch"),
    ).where(F.col("from_snapshot").isNotNull())
    w = snaps.select("snapshot_id", "weights")
    j = pairs.join(w.withColumnRenamed("snapshot_id", "from_snapshot").withColumnRenamed("weights", "a"), "from_snapshot")
    j = j.join(w.withColumnRenamed("snapshot_id", "to_snapshot").withColumnRenamed("weights", "b"), "to_snapshot")
    diff = F.zip_with("a", "b", lambda x, y: F.coalesce(y, F.lit(0.0)) - F.coalesce(x, F.lit(0.0)))
    return j.select(
        "run_id", "from_snapshot", "to_snapshot",
        (F.col("to_epoch") - F.col("from_epoch")).cast("int").alias("epochs_between"),
        F.sqrt(F.aggregate(diff, F.lit(0.0), lambda a, d: a + d * d)).alias("l2"),
    )


def _largest(blocks: Iterable[bytes]) -> Iterator[tuple[int, int]]:
    """Per part, the largest index that its examples store."""
    for _, sizes, idx, _, roles in map(pickle.loads, blocks):
        parts = np.repeat(np.abs(roles[:, 0]), sizes)
        yield from ((int(p), int(idx[parts == p].max())) for p in np.unique(parts))


def evaluate_snapshots(corpus: DataFrame, snaps: DataFrame, group: str, lam: float = config.LAMBDA,
                       values: list | None = None) -> DataFrame:
    """Per (snapshot_id, group value): n, hinge, penalty, loss, correct, accuracy.

    Results are null for a snapshot shorter than the largest index stored by the
    group's examples (a key without a weight). values lists the group's values, if known.

    Examples are parsed and packed once. Snapshots are broadcast to them in groups of
    limited size, and only sums come back.
    """
    spark = corpus.sparkSession
    if values is None:
        values = [r[0] for r in corpus.select(group).distinct().collect()]
    part = F.coalesce(*(F.when(F.col(group).eqNullSafe(F.lit(v)), i) for i, v in enumerate(values, 1)), F.lit(0))
    sizes = {r["snapshot_id"]: r["size"] for r in snaps.select("snapshot_id", F.size("weights").alias("size")).collect()}
    blocks = example_blocks(corpus, [role(part, F.col("label"))], 2**31).persist(StorageLevel.MEMORY_AND_DISK)
    found = []
    try:
        largest = blocks.mapPartitions(_largest).reduceByKey(max).collectAsMap()
        length = 1 + max([*largest.values(), *sizes.values()], default=0)
        together = max(1, BROADCAST_LIMIT_BYTES // (16 * length))
        ids = sorted(sizes) if largest else []
        for first in range(0, len(ids), together):
            table = snaps.where(F.col("snapshot_id").isin(ids[first : first + together])).select("snapshot_id", "weights").toArrow()
            own = table["snapshot_id"].to_pylist()
            weights = np.zeros((len(own), length))
            for row, snapshot in zip(weights, table["weights"]):
                row[: len(snapshot)] = snapshot.values.to_numpy(zero_copy_only=False)
            totals = pass_over(blocks, [Pass(0, float(lam), tuple(largest))] * len(own), weights)
            for snapshot_id, (by_part, _) in zip(own, totals):
                for p, t in by_part.items():
                    t = objective(t)
                    result = (int(t["n"]), t["hinge"], t["penalty"], t["loss"], int(t["correct"]), t["accuracy"])
                    found.append((snapshot_id, values[p - 1], *(result if largest[p] < sizes[snapshot_id] else [None] * 6)))
    finally:
        blocks.unpersist()
    kind = corpus.schema[group].dataType.simpleString()
    return spark.createDataFrame(found, f"snapshot_id bigint, {group} {kind}, n bigint, hinge double, penalty double, loss double, "
                                        "correct bigint, accuracy double")
