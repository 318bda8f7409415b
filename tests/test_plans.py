"""Physical plan shape: the joins and scans the design relies on."""

from seisflow import queries as Q


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_aftershock_join_is_an_equi_join(spark, small):
    plan = plan_of(Q.aftershock_evolution(spark, small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan


def test_few_mainshocks_are_broadcast(spark, small):
    plan = plan_of(Q.aftershock_pairs(spark, small)).split("InMemoryTableScan")[0]
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_location_does_not_shuffle_events(spark, small):
    plan = plan_of(Q.quakes(spark, small))
    # Location and boundary distance are broadcast joins; the only exchange is
    # the round-robin spread of a single-partition input, if any.
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan.split("InMemoryTableScan")[0]


def test_report_scan_prunes_and_pushes_down(spark, small):
    df = Q.plate_statistics(spark, small)
    text = df._jdf.queryExecution().executedPlan().treeString()
    assert "EqualTo(type,earthquake)" in text
    scan = [line for line in text.splitlines() if "quake_catalog" in line][0]
    assert "magType" not in scan and "place" not in scan
