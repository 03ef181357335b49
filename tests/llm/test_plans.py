import pytest

from tagtide.llm import jobs
from tests.executed import capture_executed_plans

BUILT_IN_ONLY_JOBS = [
    jobs.quality_verdicts,
    jobs.license_findings,
    jobs.source_mix,
    jobs.personal_data_report,
    jobs.benchmark_leaks,
    jobs.chat_examples,
]


@pytest.mark.parametrize("job", BUILT_IN_ONLY_JOBS)
def test_job_uses_only_built_in_functions_and_equi_joins(spark, sample_dir, job):
    plans = capture_executed_plans(spark, lambda: job(spark, sample_dir).collect())
    banned_ops = (
        "EvalPython",
        "InPandas",
        "InArrow",
        "ExistingRDD",
        "CartesianProduct",
        "NestedLoop",
    )
    assert plans and not [op for plan in plans for op in banned_ops if op in plan]
