"""Physical plans: no Python in the hot path, no unbounded data funnelled into one task, filters at the scan."""

import re

import pytest

from ludica.jobs import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Operators whose output is bounded by a constant or by the number of groups of an earlier
# aggregation; a single-partition exchange above them moves little data.
BOUNDED = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject", "GlobalLimit",
           "LocalLimit", "CollectLimit")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            for nxt in lines[i + 1 :]:
                d = len(nxt) - len(nxt.lstrip(" :+-"))
                if d > depth:
                    found.append(re.sub(r"^[\s:+-]+", "", nxt))
                    break
    return found


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    for child in _single_partition_inputs(plan):
        assert child.startswith(BOUNDED), f"{name}: single-partition exchange over {child[:120]}"


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(JOBS["top_mechanics"](spark, sf0001))
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    read = {c.split("#")[0] for c in columns.split(",")}
    assert read == {"bggId", "avgRating", "bayesAvg", "stdDev", "popularity", "numRatings", "mechanics", "exportedAt"}
