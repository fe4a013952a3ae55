"""Approximate reports within their stated bounds, and the score model's quality."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.sqlcheck import duck
from ticksift.operators import model as MD
from ticksift.operators import reports as R
from ticksift.plans import reports as RP
from ticksift.sources.tables import TableFolder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _within(approx, exact):
    good = 0
    for key, truth in exact.items():
        est = approx.get(key)
        assert est is not None, key
        if truth < 100:
            assert abs(est - truth) <= 2, (key, est, truth)
        good += abs(est - truth) <= 0.05 * truth
    assert good >= 0.95 * len(exact)


def test_approx_authors_per_term(spark, folder):
    approx = {r.term: r.authors for r in RP.approx_authors_per_term(spark, folder).collect()}
    exact = dict(duck(folder).execute(RP.APPROX_AUTHORS_PER_TERM_EXACT_SQL).fetchall())
    assert set(approx) == set(exact)
    _within(approx, exact)


def test_approx_daily_active_authors(spark, folder):
    approx = {r.day: r.authors for r in RP.approx_daily_active_authors(spark, folder).collect()}
    exact = dict(duck(folder).execute(RP.APPROX_DAILY_ACTIVE_AUTHORS_EXACT_SQL).fetchall())
    _within(approx, exact)


def test_score_quantiles_rank_within_one_percent(spark, folder):
    got = {r.q: r.value for r in RP.approx_score_quantiles(spark, folder).collect()}
    values = sorted(v for (v,) in duck(folder).execute(
        "SELECT raw_eng_overall FROM accounts WHERE raw_eng_overall IS NOT NULL").fetchall())
    n = len(values)
    for q in (0.5, 0.9, 0.99):
        v = got[q]
        assert v in values
        lo, hi = values.index(v), n - 1 - values[::-1].index(v)
        assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n, (q, v)


def test_score_model_beats_the_mean_on_held_out_authors(spark):
    t = TableFolder(spark, data_dir("sf0.1"))
    feats = MD.profile_features(R.latest_author_profiles(t.statuses))
    labelled = feats.join(MD.score_labels(t.score_attempts), "user_id")
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    model = MD.fit_score_model(train)
    mean = train.agg(F.avg(MD.LABEL)).first()[0]
    pred = model.transform(test)
    mae = pred.agg(F.avg(F.abs(F.col("prediction") - F.col(MD.LABEL)))).first()[0]
    base = test.agg(F.avg(F.abs(F.lit(mean) - F.col(MD.LABEL)))).first()[0]
    assert mae < base, (mae, base)
