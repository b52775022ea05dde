import pytest

from tellerwatch.operators.skew import BROADCAST_ROWS_SETTING

_LARGE_INPUT_CONF = {
    BROADCAST_ROWS_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
}


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test with defaults, then simulate large tables by disabling broadcasts and partition coalescing."""
    settings = _LARGE_INPUT_CONF if request.param == "shuffled" else {}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
