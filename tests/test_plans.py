"""Physical plans of every job: no Cartesian products or nested-loop joins,
and every job in the registry builds on the regular tables."""

import contextlib
import io

import pytest

from vitrina.jobs import JOBS, WRITING_JOBS

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(set(JOBS) - WRITING_JOBS))
def test_plan_has_no_pairwise_join(spark, data_root, name):
    df = JOBS[name](spark, f"{data_root}/sf0.01")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    assert not [w for w in FORBIDDEN if w in plan], plan
