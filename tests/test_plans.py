"""Physical plans: scans read only the needed columns and push filters down."""

from pairgraph.plans import features, quality


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_distance_reads_two_paper_columns(spark, data_root):
    plan = _plan(features.time_distance(spark, f"{data_root}/sf0.01"))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    paper_scans = [s for s in schemas if "pub_year" in s]
    assert paper_scans and all("abstract" not in s and "title" not in s for s in paper_scans)


def test_positive_graph_filter_reaches_the_scan(spark, data_root):
    plan = _plan(features.common_neighbours_positive_edges(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(label), EqualTo(label,1)" in plan


def test_profiles_have_no_python_or_cross_product(spark, data_root):
    for df in (features.token_overlap(spark, f"{data_root}/sf0.001"),
               quality.pair_quality_report(spark, f"{data_root}/sf0.001")):
        plan = _plan(df)
        assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_quality_report_has_no_nested_loop_join(spark, data_root):
    plan = _plan(quality.pair_quality_report(spark, f"{data_root}/sf0.001"))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
