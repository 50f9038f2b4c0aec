from types import SimpleNamespace

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tessellate.operators import finite_sum as fs
from tessellate.operators.relational import spread_groups
from tessellate.plans import optim
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["logistic_objective_value", "quadratic_objective_value"])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_objective_values_match_sql(spark, name, which, request):
    base = request.getfixturevalue(which)
    assert_same(getattr(optim, name)(spark, base), base, getattr(optim, name.upper() + "_SQL"), rel=1e-9, abs_=1e-9)


def _points(base):
    rows = duckdb.connect().execute(f"SELECT x, label FROM '{base}/train_points.parquet'").fetchall()
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows])


def test_ridge_optimum_zeroes_the_gradient(spark, sf01):
    x, y = _points(sf01)
    got = optim.ridge_logistic_optimum(spark, sf01).orderBy("index").toPandas()
    beta = got.coefficient.to_numpy()
    z = x @ beta
    grad = (-(y / (1 + np.exp(y * z)))[:, None] * x).mean(0) + 0.2 * beta
    assert np.linalg.norm(grad) < 1e-8
    f = np.log1p(np.exp(-y * z)).mean() + 0.2 * beta @ beta / 2
    assert got.objective.iloc[0] == pytest.approx(f, rel=1e-12)


def test_quadratic_minimizer_solves_the_normal_equation(spark, sf01):
    rows = duckdb.connect().execute(f"SELECT a, q, r FROM '{sf01}/quadratic_terms.parquet'").fetchall()
    a = sum(np.array(r[0]).reshape(20, 20) for r in rows)
    q = sum(np.array(r[1]) for r in rows)
    rr = sum(r[2] for r in rows)
    want = np.linalg.solve(2 * a, -q)
    got = optim.quadratic_minimizer(spark, sf01).first()
    assert np.allclose(got.x_star, want, rtol=1e-9, atol=1e-12)
    assert got.f_star == pytest.approx(want @ a @ want + q @ want + rr, rel=1e-9)


@pytest.mark.parametrize("scheme", ["replacement", "reshuffle", "flipflop"])
def test_visit_order_structure(spark, odd, scheme):
    df = optim.epoch_visit_order(spark, odd, epochs=4, scheme=scheme, seed=3).toPandas()
    n = duckdb.connect().execute(f"SELECT count(*) FROM '{odd}/train_points.parquet'").fetchone()[0]
    ids = set(duckdb.connect().execute(f"SELECT point_id FROM '{odd}/train_points.parquet'").df().point_id)
    assert len(df) == 4 * n and not df.duplicated(["epoch", "position"]).any()
    assert df.groupby("epoch").position.agg(["min", "max"]).eq([1, n]).all().all()
    assert set(df.point_id) <= ids
    for k in range(1, 5):
        assert df[df.epoch == k].step_size.eq((1e-3 / 3) / k ** 0.75).all()
    if scheme != "replacement":
        assert df.groupby("epoch").point_id.nunique().eq(n).all()
    if scheme == "flipflop":
        e1 = df[df.epoch == 1].sort_values("position").point_id.to_numpy()
        e2 = df[df.epoch == 2].sort_values("position").point_id.to_numpy()
        assert (e2 == e1[::-1]).all()
    if scheme == "reshuffle":
        e1 = df[df.epoch == 1].sort_values("position").point_id.to_numpy()
        e2 = df[df.epoch == 2].sort_values("position").point_id.to_numpy()
        assert (e1 != e2).any()


def _plain_path(x, y, orders, steps, lam=0.2):
    b = np.zeros(x.shape[1])
    ends = []
    for k, order in enumerate(orders):
        for i in order:
            z = x[i] @ b
            b = b - steps[k] * (-y[i] * x[i] / (1 + np.exp(y[i] * z)) + lam * b)
        ends.append(b.copy())
    return ends


@pytest.mark.parametrize("scheme", ["replacement", "reshuffle", "flipflop"])
def test_vectorised_paths_equal_plain_loops(scheme):
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(30, 3)), np.where(rng.random(30) > 0.5, 1.0, -1.0)
    obj = fs.Logistic(x, y)
    seeds = [[1, 2], [3, 4]]
    steps = np.array([[0.1 / k for k in range(1, 5)], [0.05] * 4])
    paths = fs.follow_paths(obj, scheme, steps, 4, seeds)
    for r, s in enumerate(seeds):
        g = np.random.default_rng(s)
        orders, prev = [], None
        for k in range(1, 5):
            if scheme == "replacement":
                o = g.integers(0, 30, size=30)
            elif scheme == "flipflop" and k % 2 == 0:
                o = prev[::-1]
            else:
                o = g.permutation(30)
            orders.append(o)
            prev = o
        ends = _plain_path(x, y, orders, steps[r])
        for k in range(4):
            assert np.allclose(paths[k][1][r], ends[k])
            assert np.allclose(paths[k][2][r], np.mean(ends[:k + 1], axis=0))


@pytest.mark.parametrize("scheme, debias", [("replacement", False), ("flipflop", False), ("reshuffle", True)])
def test_settling_blocks_of_visits_equals_the_plain_loop(scheme, debias, monkeypatch):
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(700, 4)) * 2, np.where(rng.random(700) > 0.4, 1.0, -1.0)
    steps = np.array([[1e-2, 1e-3, 1e-4]])
    monkeypatch.setattr(fs.Logistic, "block", lambda self, alpha: 96)
    fast = fs.follow_paths(fs.Logistic(x, y), scheme, steps, 3, [[1]], debias, start=np.ones(4))
    monkeypatch.delattr(fs.Logistic, "walk")
    plain = fs.follow_paths(fs.Logistic(x, y), scheme, steps, 3, [[1]], debias, start=np.ones(4))
    for a, b in zip(fast, plain):
        assert np.allclose(a[1], b[1], rtol=1e-9, atol=1e-12) and np.allclose(a[2], b[2], rtol=1e-9, atol=1e-12)
    assert not debias or np.allclose(fast[-1][3], plain[-1][3], rtol=1e-8)


@pytest.mark.parametrize("scheme, debias", [("replacement", False), ("flipflop", False), ("reshuffle", True)])
def test_stretches_of_a_quadratic_path_equal_the_plain_loop(scheme, debias, monkeypatch):
    rng = np.random.default_rng(6)
    half, q = rng.normal(size=(1010, 3, 3)), rng.normal(size=(1010, 3))
    steps = np.array([[0.05, 0.02, 0.01]])
    visits = []
    grad = fs.Quadratic.grad
    monkeypatch.setattr(fs.Quadratic, "grad", lambda self, x, idx: visits.append(1) or grad(self, x, idx))
    obj = fs.Quadratic(half @ half.transpose(0, 2, 1), q)
    fast = fs.follow_paths(obj, scheme, steps, 3, [[1]], debias)
    assert len(visits) < 300  # not one after another
    monkeypatch.delattr(fs.Quadratic, "walk")
    plain = fs.follow_paths(obj, scheme, steps, 3, [[1]], debias)
    for a, b in zip(fast, plain):
        assert np.allclose(a[1], b[1], rtol=1e-11) and np.allclose(a[2], b[2], rtol=1e-11)
    assert not debias or np.allclose(fast[-1][3], plain[-1][3], rtol=1e-11)


def test_a_caller_supplies_objective_and_step(spark):
    class Distance:
        """Sum of half squared distances to the points, minimal at their mean."""
        def __init__(self, pdf):
            self.p = np.stack([np.asarray(v, float) for v in pdf["p"]])
            self.n, self.d = self.p.shape

        def grad(self, x, idx):
            return x - self.p[idx]

    points = np.random.default_rng(2).normal(3, 1, (400, 2))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, p array<double>")

    def halving(epoch):
        return 0.05 / 2 ** epoch

    runs = pd.DataFrame({"method": ["reshuffle"], "run": [1], "step": [halving]})
    got = fs.train_paths(rows, fs.Objective(("p",), Distance), runs, 8, 1, n_shards=2, id_col="id").where("epoch = 8").first()
    assert got["step"] == "halving" and np.allclose(got["params"], points.mean(0), atol=0.02)


def test_logistic_curves_end_near_the_optimum(spark, sf01):
    got = optim.logistic_suboptimality_curves(spark, sf01, epochs=60).toPandas()
    x, y = _points(sf01)

    def value(b):
        return np.logaddexp(0, -y * (x @ b)).mean() + 0.1 * b @ b

    best = optim.logistic_optimum(spark, sf01)
    assert got.groupby("method").epoch.count().to_dict() == dict.fromkeys(["sgd", "reshuffle", "flipflop", "debiased"], 60)
    for r in got[got.epoch.isin([2, 60])].itertuples():
        assert 10 ** (r.suboptimality_db / 10) == pytest.approx(value(np.array(r.average_beta)) - best[1], rel=1e-6, abs=1e-13)
        assert r.deviation_db == pytest.approx(10 * np.log10(((np.array(r.average_beta) - best[0]) ** 2).sum()), abs=1e-6)
    assert (got[got.epoch == 60].suboptimality_db < 10 * np.log10(np.log(2) - best[1])).all()


def test_larger_steps_leave_larger_errors(spark, sf01):
    got = optim.step_size_error_slope(spark, sf01, steps=(2e-4, 4e-4, 6e-4, 8e-4, 1e-3, 2e-3), replicates=6).toPandas().sort_values("step_size")
    fit = got[got.in_fit]
    assert len(fit) == 5 and fit.mean_error.is_monotonic_increasing and got.slope.nunique() == 1
    assert got.slope.iloc[0] == pytest.approx((fit.step_size * fit.mean_error).sum() / (fit.step_size ** 2).sum())


def test_debiased_average_equals_a_plain_loop():
    rng = np.random.default_rng(3)
    a, q = np.stack([np.eye(2) * (i + 1) for i in range(5)]), rng.normal(size=(5, 2))
    steps = [0.02, 0.01, 0.005]
    got = fs.follow_paths(fs.Quadratic(a, q), "reshuffle", np.array([steps]), 3, [[7]], debias=True)
    order, x, starts = np.random.default_rng([7]), np.zeros(2), []
    for k, step in enumerate(steps):
        starts.append(x)
        hessian, bias = np.zeros((2, 2)), np.zeros(2)
        for i in order.permutation(5):
            gradient = 2 * a[i] @ x + q[i]
            hessian, bias = hessian + 2 * a[i], bias + a[i] @ gradient
            x = x - step * gradient
        assert np.allclose(got[k][2][0], np.mean(starts, axis=0))
    want = np.mean(starts, axis=0) + np.mean(steps) * np.linalg.solve(hessian, bias)
    assert np.allclose(got[-1][3][0], want) and got[0][3] is None


def test_trainers_spread_the_rows_over_shards(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/train_points.parquet")
    shards = rows.select(fs.shard_of(1, fs.SHARDS, "point_id")).distinct().count()
    assert shards == fs.SHARDS
    last = optim.random_reshuffle_sgd(spark, sf01, epochs=1).first()
    assert last.n_rows == rows.count()


def test_quadratic_curves_end_below_their_start(spark, sf01):
    got = optim.quadratic_suboptimality_curves(spark, sf01, epochs=50).toPandas()
    rows = duckdb.connect().execute(f"SELECT a, q FROM '{sf01}/quadratic_terms.parquet'").fetchall()
    a, q = sum(np.array(r[0]).reshape(20, 20) for r in rows), sum(np.array(r[1]) for r in rows)
    best = np.linalg.solve(2 * a, -q)

    def value(x):
        return x @ a @ x + q @ x

    assert sorted(got.groupby("method").epoch.count().items()) == [
        ("debiased", 50), ("flipflop", 50), ("reshuffle", 50), ("sgd", 50)]
    for r in got[got.epoch == 50].itertuples():
        x = np.array(r.average_x)
        assert r.suboptimality_db == pytest.approx(10 * np.log10(value(x) - value(best)), abs=1e-3)
        assert r.deviation_db == pytest.approx(10 * np.log10(((x - best) ** 2).sum()), abs=1e-6)
        assert r.suboptimality_db < 10 * np.log10(-value(best))


def test_error_histogram_counts_every_run(spark, sf01):
    got = optim.optimizer_error_histogram(spark, sf01, replicates=12, epochs=5).toPandas()
    assert len(got) == 4 * 2 * 10 and got.groupby(["method", "metric"]).n_runs.sum().eq(12).all()
    assert got[got.bin == 10].groupby("metric").n_runs.sum().gt(0).all()
    for _, g in got.groupby(["method", "metric"]):
        assert (g.lower * g.n_runs).sum() <= g.mean_error.iloc[0] * 12 * (1 + 1e-9) <= (g.upper * g.n_runs).sum() * (1 + 1e-8)


def test_suffix_averages_share_one_correction(spark, sf01):
    got = optim.reshuffle_suffix_averages(spark, sf01, epochs=20).toPandas().sort_values("share")
    assert got.n_epochs.tolist() == [2, 5, 10, 20]
    units = np.stack([(np.array(r.corrected_x) - np.array(r.average_x)) / r.mean_step for r in got.itertuples()])
    assert np.allclose(units, units[0], rtol=1e-6)
    starts = optim._trained(spark, sf01, "quadratic", ["debiased"], ["decay"], 1, 20, 1, 1).toPandas()
    ends = np.stack(starts.sort_values("epoch").params)
    assert np.allclose(got.average_x.iloc[0], ends[17:19].mean(axis=0))


def test_shard_average_weights_by_rows(spark):
    rows = [("m", 1, "0.1", 1, 0, 10, [1.0, 1.0], [1.0, 1.0], None),
            ("m", 1, "0.1", 1, 1, 30, [3.0, 5.0], [2.0, 2.0], None)]
    df = spark.createDataFrame(rows, fs.RESULT_SCHEMA)
    got = fs.average_shards(df).first()
    assert got.params == [2.5, 4.0] and got.avg_params == [1.75, 1.75] and got.n_rows == 40


def test_trainers_approach_the_optimum(spark, sf01):
    out = optim.random_reshuffle_sgd(spark, sf01, epochs=4).orderBy("epoch").toPandas()
    assert out.avg_params_db.is_monotonic_decreasing
    deb = optim.debiased_reshuffle_sgd(spark, sf01, epochs=3).toPandas()
    last = deb[deb.epoch == 3]
    assert set(last.objective) == {"logistic", "quadratic"} and last.corrected.notna().all()
    assert deb[deb.epoch < 3].corrected.isna().all()


def test_quadratic_study_shape(spark, sf01):
    s = optim.quadratic_optimizer_study(spark, sf01, replicates=6, epochs=5, run_blocks=2).toPandas()
    assert len(s) == 4 * 5 and s.n_runs.eq(6).all()
    study = optim.logistic_optimizer_study(spark, sf01, steps=(1e-3,), replicates=2, epochs=2).toPandas()
    assert len(study) == 4 * 2 * 2 and study.error_db.notna().all()


def test_paths_hold_the_order_of_one_run_at_a_time():
    import tracemalloc
    n, runs = 200_000, 12
    rng = np.random.default_rng(4)
    obj = fs.Logistic(rng.normal(size=(n, 2)), np.where(rng.random(n) < 0.5, -1.0, 1.0))
    tracemalloc.start()
    fs.follow_paths(obj, "reshuffle", np.full((runs, 1), 1e-5), 1, [[r] for r in range(runs)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < runs * n * 8 / 2


def test_runs_are_dealt_to_every_core():
    for cores, blocks in ((1, 4), (8, 8), (12, 12), (13, 16)):
        session = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=cores))
        assert optim.blocks_of_runs(session, 4) == blocks


def test_parts_of_a_long_path_follow_the_whole_path():
    rng = np.random.default_rng(8)
    x, y = rng.normal(size=(400, 3)), np.where(rng.random(400) < 0.5, -1.0, 1.0)
    steps = np.full(200, 0.02)
    parts = fs.epoch_parts(steps, len(x), fs.LAMBDA, 3)
    assert [p[1] for p in parts[1:]] == [p[2] + 1 for p in parts[:-1]] and len(parts) == 3
    assert (parts[0][:2], parts[-1][2]) == ((1, 1), 200) and max(last - begin for begin, _, last in parts) < 100
    assert fs.epoch_parts(steps, 10, fs.LAMBDA, 3) == [(1, 1, 200)]  # its start never fades
    obj = fs.Logistic(x, y)
    for scheme in fs.SCHEMES:
        whole = fs.follow_paths(obj, scheme, steps[None], 200, [[3]], restart=True)
        for begin, first, last in parts:
            part = fs.follow_paths(obj, scheme, steps[None, :last], last, [[3]], first=begin, restart=True)
            for (k, point, *_), (epoch, expected, *_) in zip(part[first - begin:], whole[first - 1:last], strict=True):
                assert k == epoch and np.allclose(point, expected, rtol=0, atol=1e-11)


def test_curves_of_a_path_in_parts_are_those_of_the_whole_path(spark):
    rng = np.random.default_rng(9)
    rows = spark.createDataFrame([(i, v.tolist(), 1 - 2 * (i % 2)) for i, v in enumerate(rng.normal(size=(300, 2)))],
                                 "point_id bigint, x array<double>, label int")
    runs = pd.DataFrame([("flipflop", 1, 0.02), ("debiased", 1, 0.02)], columns=["method", "run", "step"])
    # the second plan begins its last part at the start, so it follows all visits twice
    one, two = (fs.train_paths(rows, "logistic", runs, 80, 1, 1, 2, parts=parts).toPandas().sort_values(["method", "epoch"])
                for parts in ([(1, 1, 60), (31, 61, 80)], [(1, 1, 2), (1, 3, 80)]))
    assert len(one) == len(two) == 160
    for col in ("params", "avg_params"):
        assert np.allclose(np.stack(one[col]), np.stack(two[col]), rtol=0, atol=1e-9)
    ends = np.stack(two[two.method == "flipflop"]["params"])
    assert np.allclose(np.stack(two[two.method == "flipflop"]["avg_params"])[-1], ends.mean(0))
    assert np.allclose(*(d.corrected.dropna().iloc[0] for d in (one, two)), atol=1e-9) and one.corrected.notna().sum() == 1


def test_groups_of_long_work_do_not_share_a_task(spark):
    for groups in (4, 7, 8):
        rows = spark.range(0, 20_000, 1, 4).selectExpr("id", f"explode(sequence(0, {groups - 1})) AS block")
        dealt = spread_groups(rows, ["block"], groups).selectExpr("block", "spark_partition_id() AS task").distinct()
        assert dealt.groupBy("task").count().where("count > 1").count() == 0


def test_a_task_holds_its_rows_once():
    import tracemalloc
    n, d = 200_000, 10
    flat = pa.array(np.random.default_rng(2).normal(size=n * d))
    x = pa.ListArray.from_arrays(pa.array(np.arange(0, n * d + 1, d, dtype=np.int32)), flat)
    table = pa.table({"x": pa.chunked_array([x[i:i + 10_000] for i in range(0, n, 10_000)]), "label": np.ones(n, dtype=np.int32)})
    order = np.arange(n)[::-1].copy()
    tracemalloc.start()
    obj = fs.Logistic.of(fs._in_order(table, ("x", "label"), order))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * n * d * 8
    assert np.array_equal(obj.away[0], -flat.to_numpy()[-d:])
