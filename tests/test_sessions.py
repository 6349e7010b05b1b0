"""Visits from streamed events that arrive late, repeatedly and in any order. All rows are made up."""

from __future__ import annotations

import datetime as dt
import uuid

from starmart.schemas import EVENTS
from starmart.streaming.sessions import SessionTables


def _at(minute, second=0, micro=0):
    return dt.datetime(2024, 5, 1, 10) + dt.timedelta(minutes=minute, seconds=second, microseconds=micro)


def _event(number, time, user=1, kind="view"):
    return (number, time, user, kind, None, None)


def test_late_events_extend_and_join_visits(spark, scratch):
    run = uuid.uuid4().hex[:8]
    visits = SessionTables(spark, f"slots_{run}", f"visits_{run}", f"{scratch}/tables", parts=2)

    def arrive(*events):
        spark.createDataFrame(events, EVENTS).write.mode("append").parquet(f"{scratch}/in")
        visits.update(f"{scratch}/in", f"{scratch}/checkpoint")
        return sorted(map(tuple, visits.read().collect()))

    first = arrive(
        _event(1, _at(0)), _event(2, _at(50), kind="purchase"), _event(3, None), _event(4, _at(1), user=None), _event(5, _at(3), user=2)
    )
    assert first == [(1, _at(0), _at(0), 1, 0), (1, _at(50), _at(50), 1, 1), (2, _at(3), _at(3), 1, 0)]
    # An event between two visits joins them; one sent again counts once; another with its id counts.
    joined = arrive(_event(6, _at(25)), _event(2, _at(50), kind="purchase"), _event(2, _at(51), kind="Purchase"))
    assert joined == [(1, _at(0), _at(51), 4, 1), (2, _at(3), _at(3), 1, 0)]
    # Exactly 30 minutes continue a visit, a microsecond more does not.
    last = arrive(_event(7, _at(81)), _event(8, _at(33, 0, 1), user=2), _event(9, _at(-30)))
    assert last == [(1, _at(-30), _at(81), 6, 1), (2, _at(3), _at(3), 1, 0), (2, _at(33, 0, 1), _at(33, 0, 1), 1, 0)]
    visits.update(f"{scratch}/in", f"{scratch}/checkpoint")
    assert sorted(map(tuple, visits.read().collect())) == last
