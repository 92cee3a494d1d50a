import pytest

from riskloom.llm.keys import BROADCAST_SETTING


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to exercise the code paths for large tables."""
    settings = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
