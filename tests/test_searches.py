"""Recorded searches on a lasting store, and the network of mentions by brute force."""

import numpy as np

from tests.conftest import data_dir
from ticksift.plans.behaviour import FOLLOW, mention_influence
from ticksift.plans.searches import run_searches
from ticksift.sources.store import SnapshotStore
from ticksift.sources.tables import TableFolder


def test_runs_in_steps_and_again_give_the_same_accounts(spark, tmp_path):
    tables = TableFolder(spark, data_dir("sf0.001"))
    whole = sorted(run_searches(spark, tables, str(tmp_path / "whole")).collect(), key=lambda r: r.user_id)
    stepped = run_searches(spark, tables, str(tmp_path / "steps"), rounds_per_step=5)
    assert whole and sorted(stepped.collect(), key=lambda r: r.user_id) == whole
    again = run_searches(spark, tables, str(tmp_path / "whole"))
    assert sorted(again.collect(), key=lambda r: r.user_id) == whole


def test_influence_equals_the_solved_equations(spark, tmp_path):
    # A chain, a cycle, a repeated mention and accounts that mention nobody.
    mentions = [(1, 1, 2), (2, 1, 2), (3, 1, 3), (4, 2, 3), (5, 3, 4), (6, 4, 5), (7, 5, 4), (8, 6, 7), (9, 8, 7)]
    n = 8
    moves = np.zeros((n, n))
    for _, source, target in mentions:
        moves[target - 1, source - 1] += 1
    made = moves.sum(0)
    moves = np.where(made > 0, moves / np.maximum(made, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - FOLLOW * moves, np.full(n, (1 - FOLLOW) / n))
    frame = spark.createDataFrame(mentions, "id long, source long, target long")
    got = {r.user_id: r for r in mention_influence(frame, SnapshotStore(spark, str(tmp_path))).collect()}
    assert np.allclose([got[i + 1].influence for i in range(n)], exact, rtol=0.01)
    assert abs(sum(r.influence for r in got.values()) - 1) < 1e-9
    assert got[2].mentions == 2 and got[1].mentions == 0
    none = mention_influence(frame.limit(0), SnapshotStore(spark, str(tmp_path / "none")))
    assert none.count() == 0
