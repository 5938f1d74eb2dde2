"""Disable broadcast joins so that small test tables use the same join strategy as large ones."""

import pytest

from cotally.plans import joins


@pytest.fixture(autouse=True)
def without_broadcasts(monkeypatch, configure):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
