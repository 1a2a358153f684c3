"""Statistics over rate series: boundary cases and the run/sample equivalence."""

import random

import pytest
from pyspark.sql import functions as F

from icuwave.functions.expressions import round2
from icuwave.operators import stats as st


def _samples(spark, values, pid=1):
    rows = [(pid, i, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "patient_id long, pos long, hr float")


def _stats(spark, values):
    runs = st.as_runs(_samples(spark, values))
    return st.summarize_histogram(st.rate_histogram(runs), weight="count").first()


def test_mixed_series(spark):
    r = _stats(spark, [0] * 201 + [75] * 200 + [60] * 199)
    assert (r["min"], r["max"], r["mean"], r["median"], r["mode"], r["std"]) == (
        0.0, 75.0, 44.9, 60.0, 0.0, 32.48)
    assert r["kurtosis"] == pytest.approx(-1.509724, abs=1e-6)


def test_median_is_observed(spark):
    r = _stats(spark, [60, 60, 75, 100])
    assert r["median"] == 60.0 and r["std"] == 18.87
    assert r["kurtosis"] == pytest.approx(-1.086899, abs=1e-6)


def test_mode_ties_take_smallest(spark):
    assert _stats(spark, [60, 60, 75, 75, 1])["mode"] == 60.0


def test_constant_series(spark):
    r = _stats(spark, [72.5] * 10)
    assert r["std"] == 0.0 and r["kurtosis"] == 0.0


def test_single_sample_std_is_null(spark):
    assert _stats(spark, [80])["std"] is None


def test_round2_half_even_in_binary(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (0.575,), (1.005,), (78.125,), (None,),
                                (float("nan"),)], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got[:6] == [0.12, 0.14, 0.57, 1.0, 78.12, None]
    assert got[6] != got[6]


def test_runs_equal_exploded_samples(spark):
    rng = random.Random(7)
    runs, samples, pos = [], [], 0
    for _ in range(60):
        n = rng.randint(1, 40)
        hr = float(rng.choice([0, 60, 62.5, 75, 93.75, 120]))
        runs.append((1, pos, n, hr))
        samples.extend((1, p, hr) for p in range(pos, pos + n))
        pos += n
    r = spark.createDataFrame(runs, "patient_id long, pos long, n long, hr float")
    s = st.as_runs(spark.createDataFrame(samples, "patient_id long, pos long, hr float"))
    period = 97
    a = st.padded_hourly_statistics(r, period=period, min_samples=10).orderBy("hour").collect()
    b = st.padded_hourly_statistics(s, period=period, min_samples=10).orderBy("hour").collect()
    assert len(a) == 12
    for x, y in zip(a, b):
        assert x.asDict() == pytest.approx(y.asDict())


def test_min_samples_boundary(spark):
    runs = spark.createDataFrame([(1, 0, 200, 60.0), (2, 0, 201, 60.0)],
                                 "patient_id long, pos long, n long, hr float")
    got = [r.patient_id for r in st.whole_stay_statistics(runs, 200).collect()]
    assert got == [2]


def test_incomplete_hours_are_padded(spark):
    period = 5
    runs = spark.createDataFrame([(1, 0, 5, 60.0), (2, 0, 6, 60.0)],
                                 "patient_id long, pos long, n long, hr float")
    rows = st.padded_hourly_statistics(runs, period=period, min_samples=0).collect()
    by = {(r.patient_id, r.hour): r for r in rows}
    assert len(rows) == 24
    assert not by[(1, 1)].complete and by[(1, 1)]["min"] == -1.0
    assert by[(2, 1)].complete and by[(2, 1)]["mean"] == 60.0
    assert not by[(2, 2)].complete


def test_rates_that_return_in_later_hours_count_together(spark):
    runs = st.as_runs(_samples(spark, [60, 60, 75, 90, 90, 75, 75, 60, 90, 75, 80]))
    rows = st.hourly_statistics(runs, period=5, min_samples=0).orderBy("hour").collect()
    assert [(r.hour, r["mode"], r["median"], r["mean"]) for r in rows] == [(1, 60.0, 75.0, 75.0), (2, 75.0, 75.0, 75.0)]


@pytest.mark.parametrize("statistics", [st.hourly_statistics, st.padded_hourly_statistics])
def test_histograms_are_not_repeated_for_later_hours(spark, capsys, statistics):
    """Repeated rows that wait in joins and windows take many times the memory of the runs."""
    statistics(st.as_runs(_samples(spark, range(70))), period=5).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Window" not in plan and "Join" not in plan


def test_expand_horizons(spark):
    s = _samples(spark, list(range(70)))
    rows = st.expand_horizons(s, period=5).collect()
    hours_of = {}
    for r in rows:
        hours_of.setdefault(r.pos, []).append(r.hour)
    assert sorted(hours_of[0]) == list(range(1, 13))
    assert 60 not in hours_of and sorted(hours_of[59]) == [12]
