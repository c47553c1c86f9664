"""Rows that come late, twice or out of order are neither lost nor counted twice. All rows here are made up."""

from strata.sources import app_log, binlog
from strata.sources.readings import readings


def test_every_bad_line_is_kept_as_it_arrived(spark):
    lines = ["  broken {", "  broken {", "{}", '17|{"mid":"","et":[{"en":"a","ett":"1"},{"en":"b","ett":"2"}]}']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert sorted(r.text for r in app_log.quarantine(app_log.parse(df)).collect()) == sorted(lines)


def test_a_change_that_a_later_one_overtook_never_held(spark):
    rows = [(1, "2024-05-01 10:00:00"), (2, "2024-05-02 00:00:05"), (3, "2024-05-01 23:59:58"), (4, "2024-05-03 08:00:00")]
    log = spark.createDataFrame(rows, "seq long, at string").selectExpr(
        "seq", "'cart_info' AS tbl", "'update' AS op", "CAST(at AS timestamp) AS commit_ts", "map('id', '7', 'n', CAST(seq AS string)) AS data")
    got = [(r.seq, str(r.valid_from), str(r.valid_to)) for r in binlog.versions(log, "cart_info").orderBy("seq").collect()]
    assert got == [(1, "2024-05-01 10:00:00", "2024-05-01 23:59:58"), (3, "2024-05-01 23:59:58", "2024-05-03 08:00:00"),
                   (4, "2024-05-03 08:00:00", "None")]


def test_readings_without_a_time_count_where_time_plays_no_part(spark):
    events = spark.createDataFrame([(1, 1, None, 5.0), (1, 2, 10, 4.0), (None, 3, 10, 9.0)], "user_id long, event_id long, ts long, value double")
    events = events.selectExpr("user_id", "event_id", "timestamp_seconds(ts) AS ts", "value")
    assert readings(events).count() == 1 and readings(events, timed=False).count() == 2
