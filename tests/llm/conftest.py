"""Disable automatic broadcasts so corpus operators use the same joins as on large inputs."""

import pytest


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(configured):
    configured(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 4}
    )
