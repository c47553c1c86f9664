"""Tables kept by streams equal batch results after any arrival order, in one run or several."""

import os

import pytest

import oracle
from strata.plans import clickstream, live
from test_streaming import _copy, _rows, _staged


def follow_in_two_runs(spark, run, work, parts, source):
    _copy(parts[:1], source)
    folders = [os.path.join(work, name) for name in ("store", "checkpoint")]
    run(spark, source, *folders).count()
    _copy(parts[1:], source)
    return run(spark, source, *folders)


@pytest.mark.parametrize("order", [["ts", "user_id"], ["user_id"]])  # by time, and rows of all times in each file
def test_hot_items_equal_batch(spark, tiny, order):
    got = follow_in_two_runs(spark, live.follow_hot_items, *_staged(spark, tiny, "behavior_log", order, 3))
    assert _rows(got) == _rows(clickstream.hot_items(spark, tiny))


@pytest.mark.parametrize("order", [["kafka_ts", "kafka_offset"], ["value"]])
def test_members_equal_batch(spark, small, order):
    got = follow_in_two_runs(spark, live.follow_members, *_staged(spark, small, "signup_topic", order, 3))
    want = oracle.rows_of_sql(oracle.duck(small), live.MEMBER_WIDE_STREAM_SQL)
    assert len(want) > 100 and not oracle.diff(oracle.rows_of_spark(got), want), oracle.diff(oracle.rows_of_spark(got), want)
