"""Site-wide standing against the exact solution of its equations."""

import numpy as np
from helpers import data_dir

from tagwise.operators.standing import answer_links, expert_rank


def test_scores_solve_the_equations(spark):
    posts = spark.read.parquet(f"{data_dir('odd')}/posts.parquet")
    links = [(r.asker, r.answerer, r.n) for r in answer_links(posts).collect()]
    users = sorted({u for a, b, _ in links for u in (a, b)})
    at, n = {u: i for i, u in enumerate(users)}, len(users)
    weight = np.zeros((n, n))
    for asker, answerer, count in links:
        weight[at[answerer], at[asker]] = count
    total = weight.sum(0)
    step = np.where(total > 0, weight / np.maximum(total, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    found = {r.user_id: (r.score, r.n_answers) for r in expert_rank(posts).collect()}
    assert found.keys() == set(users)
    for user, (score, answers) in found.items():
        assert abs(score / exact[at[user]] - 1) < 1e-3 and answers == weight[at[user]].sum()


def test_no_answers(spark):
    posts = spark.read.parquet(f"{data_dir('odd')}/posts.parquet")
    assert expert_rank(posts.limit(0)).collect() == []
