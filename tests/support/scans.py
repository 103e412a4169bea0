"""Count a job's table scans from the physical plans of its executed queries."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# AQE reports both the final and the initial plan. Strip the initial plan to avoid double counting.
_INITIAL_PLAN_PATTERN = re.compile(
    r"^([ :]*)\+- == Initial Plan ==\n(?:\1   .*\n)*", re.MULTILINE
)
_EXPLAIN_CONF = {
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.maxMetadataStringLength": "1000",
}


@contextmanager
def counted_scans(spark: SparkSession) -> Iterator[Callable[[str], int]]:
    """Yield a function that counts file scans matching a path substring. Call it after the block exits."""
    status_store, plans = spark._jsparkSession.sharedState().statusStore(), []

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - 300), 300
        )
        return [executions.apply(index) for index in range(executions.size())]

    baseline_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    for key, value in _EXPLAIN_CONF.items():
        spark.conf.set(key, value)
    try:
        yield lambda path: sum(
            path in scan for plan in plans for scan in re.findall("FileScan .*", plan)
        )
    finally:
        for key in _EXPLAIN_CONF:
            spark.conf.unset(key)
    plans += [
        _INITIAL_PLAN_PATTERN.sub("", run.physicalPlanDescription())
        for run in get_recent_executions()
        if run.executionId() > baseline_id
    ]
