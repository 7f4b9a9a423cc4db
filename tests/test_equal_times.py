"""Losses at equal times, compared with a search for each run's latest entry."""

import math
import random

import pytest

from sparsvm.plans.runs import losses_at_equal_times


def test_losses_at_equal_times_equal_a_search(spark):
    """Made-up curves with equal times, entries on the grid, a negative time and missing losses."""
    rng = random.Random(9)
    rows = []
    for run in range(30):
        config = ("Spark", run % 3, None if run % 3 == 2 else 50)
        times = sorted(rng.choice([rng.uniform(-1, 95), 10.0 * rng.randrange(9)]) for _ in range(rng.randint(1, 9)))
        rows += [(run, *config, i, t, None if rng.random() < 0.2 else rng.random()) for i, t in enumerate(times, 1)]
    schema = "log_id long, running_mode string, n_workers int, subset_size int, epoch int, elapsed_s double, loss_val double"
    want = {}
    for config in {r[1:4] for r in rows}:
        own = [r for r in rows if r[1:4] == config and r[6] is not None]
        for at in range(0, 10 * math.ceil(max(r[5] for r in own) / 10) + 1, 10):
            latest = {r[0]: r[6] for r in sorted(own, key=lambda r: (r[5], r[4])) if r[5] <= at}
            if latest:
                losses = latest.values()
                want[*config, at] = (len(losses), pytest.approx(sum(losses) / len(losses)), min(losses), max(losses))
    found = losses_at_equal_times(spark.createDataFrame(rows, schema)).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == want and len(found) == len(want)
