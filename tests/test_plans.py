"""Plan properties of every job: apart from the one parse of credit documents all
work stays in JVM expressions, and no join pairs every row with every row."""

import os
import re

import pytest

from ledgerlens.operators import commerce, credit, diagnostics, experiments
from ledgerlens.plans.catalog import JOBS
from ledgerlens.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
             "MapInPandas", "FlatMapCoGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


#: The step in which Python's XML parser reads credit documents.
DOCUMENT_PARSE = re.compile(r"ArrowEvalPython \[_parsed\([^\n]*|[^\n]*_parsed\(content[^\n]*")


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return DOCUMENT_PARSE.sub("", df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture(scope="module")
def smallest(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_plan_has_no_python_or_cross_join(spark, smallest, name):
    plan = _plan(JOBS[name](spark, smallest))
    assert not [f for f in FORBIDDEN if f in plan]


def test_operator_plans_before_writes(spark, smallest):
    """Jobs that write tables return a scan of what they wrote; check the
    plans of the operators behind them directly."""
    t = {n: read_table(spark, smallest, n) for n in
         ("shop_users", "shop_orders", "shop_events", "ab_exposures", "experiments", "credit_files")}
    units = experiments.exposure_units(t["ab_exposures"], t["experiments"], t["shop_orders"],
                                       keep_internal=True)
    frames = [
        diagnostics.daily_visits(t["shop_events"]),
        units,
        experiments.audit(units, t["ab_exposures"], t["experiments"]),
        credit.loan_states(t["credit_files"]),
        credit.latest_loan_snapshot(credit.loan_states(t["credit_files"])),
        commerce.user_order_summary(t["shop_orders"]),
    ]
    for df in frames:
        plan = _plan(df)
        assert not [f for f in FORBIDDEN if f in plan]
