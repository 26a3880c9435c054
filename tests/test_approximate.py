"""Approximate results stay within their stated error of the exact answers."""

import duckdb
from reelgraph.plans import graph_jobs


def _within(estimate, exact, small=100, slack=2):
    if exact == 0:
        return estimate == 0
    if exact <= small:
        return abs(estimate - exact) <= slack
    return abs(estimate - exact) <= 0.15 * exact


def _check_counts(pairs):
    assert pairs, "no rows to compare"
    wrong = [(e, x) for e, x in pairs if not _within(e, x)]
    assert not wrong, wrong[:10]
    close = sum(1 for e, x in pairs if abs(e - x) <= 0.05 * max(x, 1) or (x <= 100 and abs(e - x) <= 2))
    assert close >= 0.95 * len(pairs)


def test_approx_distinct_collaborators(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    exact = {r.nconst: r.collaborators for r in graph_jobs.collaborator_counts(spark, folder).collect()}
    approx = {r.nconst: r.collaborators for r in graph_jobs.approx_distinct_collaborators(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    _check_counts([(approx[k], exact[k]) for k in exact])
