"""Session outcomes on a stream that stops and restarts, against all lines at once.  Small log lines are made up for the test."""

from __future__ import annotations

from datetime import UTC, datetime

import pandas as pd

from bidscope.schema import LOG_COLUMNS
from bidscope.streaming import sessions

START = datetime(2026, 6, 1, 12, tzinfo=UTC)


def line(session, mode, **fields):
    fields |= {"sessionid": session, "requestmode": mode, "iseffective": 1}
    return ",".join(str(fields.get(name, "0" if kind != "string" else "")) for name, kind in LOG_COLUMNS)


WAVES = [
    [(0, line("a", 1)), (0, line("b", 1)), (0, "cut,short"), (0, line("", 2))],
    [(60, line("a", 2)), (120, line("a", 3)), (121, line("b", 1, isbilling=1, iswin=1))],
    [(130, line("c", 2)), (130, line("c", 2)), (245, line("d", 1))],
    [(251, line("d", 3)), (365, line("e", 1))],
]
EXPECTED = [("a", 0, False, True, True), ("b", 0, False, False, False), ("b", 121, True, False, False), ("c", 130, False, True, False)]


def test_order_within_a_batch_does_not_matter():
    hour = 3600
    arrivals = [(5 * hour, False, True, False), (0, True, False, False), (2 * hour, False, False, True), (3 * hour, False, False, False)]
    over, state = sessions.follow(arrivals, None, 2 * hour)
    assert over == [(0, True, False, True)]
    assert state == (3 * hour, False, True, False)


class Held:
    """State of one bucket, kept in plain Python."""

    exists, hasTimedOut, get, due = False, False, None, None

    def getCurrentWatermarkMs(self):
        return 0

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, due):
        self.due = due


def test_one_call_follows_all_sessions_of_a_bucket():
    hour, state = 3_600_000_000, Held()
    lines = pd.DataFrame([("b", 4 * hour, False, True, False), ("a", hour, True, False, False), ("b", hour, False, False, False)], columns=["sessionid", "at", *sessions.OUTCOMES])
    (over,) = sessions._update((0,), iter([lines]), state)
    assert over.values.tolist() == [["b", hour, False, False, False]]
    assert state.get == (["a", "b"], [hour, 4 * hour], [True, False], [False, True], [False, False])
    assert state.due == 3 * 3_600_000 - 1000
