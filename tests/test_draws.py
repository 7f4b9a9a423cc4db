"""Hash draws, batch-size rules and the laws of the split and the mini-batch sample."""

import math

import pytest

from sparsvm import config, jobs


@pytest.mark.parametrize("n,s,fraction,rate", [(1, 50, 0.002160, 0.3), (10, 50, 0.021599, 0.3),
                                               (10, 100, 0.043198, 0.6), (4, 1000, 0.172794, 0.9),
                                               (24, 1000, 1.0, 0.9)])
def test_batch_rules(n, s, fraction, rate):
    assert config.batch_fraction(n * s, 23149) == pytest.approx(fraction, abs=1e-6)
    assert config.learning_rate(n * s) == pytest.approx(rate)


def test_split_law(spark, sf001):
    split = jobs.train_validation_split(spark, sf001)
    rows = split.collect()
    n = len(rows)
    k = sum(r.split == "validation" for r in rows)
    assert len({r.line_id for r in rows}) == n
    assert abs(k / n - 0.1) <= 4 * math.sqrt(0.1 * 0.9 / n)


def test_minibatch_law(spark, sf001):
    train_n = jobs._corpus(spark, sf001).where("part = 'train'").count()
    draws = jobs.minibatch_sample(spark, sf001, n_workers=1, subset_size=50).collect()
    f = min(1.0, 50 / train_n)
    for e in (1, 2, 3):
        ids = [r.line_id for r in draws if r.epoch == e]
        assert len(ids) == len(set(ids))
        assert abs(len(ids) - f * train_n) <= 4 * math.sqrt(train_n * f * (1 - f)) + 1
    full = jobs.minibatch_sample(spark, sf001).collect()
    assert len(full) == 3 * train_n
