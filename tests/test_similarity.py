"""Histograms and KL divergence against NumPy."""

from __future__ import annotations

import math

import numpy as np

from sluice.operators.similarity import histograms, kl_divergence


def _numpy_kl(real, other, bins=20):
    lo, hi = min(min(real), min(other)), max(max(real), max(other))
    if lo == hi:
        return 0.0
    edges = np.linspace(lo, hi, bins + 1)
    p, _ = np.histogram(real, bins=edges, density=True)
    q, _ = np.histogram(other, bins=edges, density=True)
    p = p + 1e-9
    q = q + 1e-9
    p, q = p / p.sum(), q / q.sum()
    return float(np.sum(p * np.log(p / q)))


def _samples(spark, real, other):
    rows = [("c", "a", float(x)) for x in real] + [("c", "b", float(x)) for x in other]
    return spark.createDataFrame(rows, "column_name string, side string, x double")


def test_kl_matches_numpy_with_empty_bins(spark):
    rng = np.random.default_rng(7)
    real = list(rng.normal(100, 15, 500).round(1))
    other = list(rng.normal(120, 5, 300).round(1)) + [0.0, 0.01 * 37]
    got = kl_divergence(_samples(spark, real, other)).collect()[0]
    assert math.isclose(got["kl"], _numpy_kl(real, other), rel_tol=1e-9, abs_tol=1e-12)


def test_kl_of_a_sample_with_itself_is_zero(spark):
    xs = [float(i % 13) for i in range(100)]
    assert abs(kl_divergence(_samples(spark, xs, xs)).collect()[0]["kl"]) < 1e-12


def test_kl_null_for_small_samples_and_zero_for_constant(spark):
    assert kl_divergence(_samples(spark, [1.0] * 5, [2.0] * 50)).collect()[0]["kl"] is None
    assert kl_divergence(_samples(spark, [3.0] * 20, [3.0] * 20)).collect()[0]["kl"] == 0.0


def test_histogram_edges_and_last_bin(spark):
    xs = [i / 100 for i in range(101)]
    h = histograms(_samples(spark, xs, xs)).orderBy("bin").collect()
    counts, _ = np.histogram(xs, bins=np.linspace(0.0, 1.0, 21))
    assert [r["count_a"] for r in h] == list(counts)
    assert h[-1]["upper"] == 1.0
