import os
import tempfile
import time

import pytest

from churnwise.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra={"spark.driver.memory": "8g", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="churnwise-test-"))
    yield session
    session.stop()
