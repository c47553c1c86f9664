"""Online-school exam warehouse: dimensions, the answer detail fact and paper and question reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import ratio
from strata.operators.topk import top_k_per_group
from strata.session import load_table
from strata.sources.edu import feed, feed_set

CHAPTER_FEEDS = ("QzChapter", "QzChapterList", "QzPoint", "QzPointQuestion")
COURSE_FEEDS = ("QzSiteCourse", "QzCourse", "QzCourseEduSubject")
MAJOR_FEEDS = ("QzMajor", "QzWebsite", "QzBusiness")
PAPER_FEEDS = ("QzPaperView", "QzCenterPaper", "QzCenter", "QzPaper")
QUESTION_FEEDS = ("QzQuestion", "QzQuestionType")


def _ods(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "edu_ods")


def chapter_dim(spark: SparkSession, data_dir: str, feeds: dict | None = None) -> DataFrame:
    """Chapter with its chapter list, knowledge points and point questions (one row per question)."""
    f = feeds or feed_set(_ods(spark, data_dir), CHAPTER_FEEDS)
    ch = f["QzChapter"].select("chapterid", "chapterlistid", "chaptername", "sequence", "courseid", "dn")
    cl = f["QzChapterList"].select("chapterlistid", "chapterlistname", "dn")
    pt = f["QzPoint"].select("pointid", "pointname", "chapterid", "dn")
    pq = f["QzPointQuestion"].select("pointid", "questionid", "questype", "dn")
    return (ch.join(cl, ["chapterlistid", "dn"]).join(pt, ["chapterid", "dn"]).join(pq, ["pointid", "dn"])
            .select("chapterid", "chapterlistid", "chaptername", "sequence", "chapterlistname", "courseid",
                    "pointid", "pointname", "questionid", "questype", "dn"))


def course_dim(spark: SparkSession, data_dir: str, feeds: dict | None = None) -> DataFrame:
    """Site course with its course and education subject."""
    f = feeds or feed_set(_ods(spark, data_dir), COURSE_FEEDS)
    sc = f["QzSiteCourse"].select("sitecourseid", "siteid", "courseid", "sitecoursename", "dn")
    c = f["QzCourse"].select("courseid", "coursename", "majorid", "dn")
    s = f["QzCourseEduSubject"].select("courseid", "edusubjectid", "courseeduid", "dn")
    return (sc.join(c, ["courseid", "dn"]).join(s, ["courseid", "dn"])
            .select("sitecourseid", "siteid", "courseid", "sitecoursename", "coursename", "majorid",
                    "edusubjectid", "courseeduid", "dn"))


def major_dim(spark: SparkSession, data_dir: str, feeds: dict | None = None) -> DataFrame:
    """Major with its website and business unit."""
    f = feeds or feed_set(_ods(spark, data_dir), MAJOR_FEEDS)
    m = f["QzMajor"].select("majorid", "businessid", "siteid", "majorname", "shortname", "dn")
    w = f["QzWebsite"].select("siteid", "sitename", "domain", "dn")
    b = f["QzBusiness"].select("businessid", "businessname", "dn")
    return (m.join(w, ["siteid", "dn"]).join(b, ["businessid", "dn"])
            .select("majorid", "businessid", "siteid", "majorname", "shortname", "sitename", "domain",
                    "businessname", "dn"))


def paper_dim(spark: SparkSession, data_dir: str, feeds: dict | None = None) -> DataFrame:
    """Paper view with an optional centre and its required paper."""
    f = feeds or feed_set(_ods(spark, data_dir), PAPER_FEEDS)
    pv = f["QzPaperView"].select("paperviewid", "paperid", "paperviewname", "iscontest", "dn")
    cp = f["QzCenterPaper"].select("paperviewid", "centerid", "dn")
    c = f["QzCenter"].select("centerid", "centername", "dn")
    p = f["QzPaper"].select("paperid", "papername", "totalscore", "courseid", "dn")
    return (pv.join(cp, ["paperviewid", "dn"], "left").join(c, ["centerid", "dn"], "left")
            .join(p, ["paperid", "dn"])
            .select("paperviewid", "paperid", "paperviewname", "iscontest", "centerid", "centername",
                    "papername", "totalscore", "courseid", "dn"))


def question_dim(spark: SparkSession, data_dir: str, feeds: dict | None = None) -> DataFrame:
    """Question with its question type."""
    f = feeds or feed_set(_ods(spark, data_dir), QUESTION_FEEDS)
    q = f["QzQuestion"].select("questionid", "parentid", "questypeid", "quesviewtype", "content",
                                       "answer", "score", "dn")
    t = f["QzQuestionType"].select("questypeid", "viewtypename", "papertypename", "dn")
    return q.join(t, ["questypeid", "dn"]).select(
        "questionid", "parentid", "questypeid", "quesviewtype", "content", "answer", "score", "viewtypename",
        "papertypename", "dn")


def answer_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exam answer joined to its course, chapter, major, paper and question dimensions.

    The chapter dimension has one row per point question, so an answer repeats once per row of
    its chapter; that grain is intended. The sixteen dimension feeds come from one scan of the
    file drop; the answer feed is parsed on its own. Dimensions are joined on their keys with
    ordinary (shuffle or adaptive-broadcast) joins: dimension sizes grow with the catalogue, so
    no side is forced into a broadcast."""
    return _answers(spark, data_dir, lambda chapter: chapter).select(
        "userid", "paperviewid", "paperviewname", "chapterid", "sitecourseid", "majorid", "questionid",
        "useranswer", "istrue", "score", "spendtime", "lasttime", "dt", "dn")


def _weighted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer detail with ``repeats`` in place of the rows that an answer repeats for its chapter."""
    return _answers(spark, data_dir, lambda chapter: chapter.groupBy("chapterid", "dn").agg(F.count("*").alias("repeats")))


def _answers(spark: SparkSession, data_dir: str, chapters: Callable[[DataFrame], DataFrame]) -> DataFrame:
    ods = _ods(spark, data_dir)
    ans = feed(ods, "QzMemberPaperQuestion")
    f = feed_set(ods, CHAPTER_FEEDS + COURSE_FEEDS + MAJOR_FEEDS + PAPER_FEEDS + QUESTION_FEEDS)
    course = course_dim(spark, data_dir, f).select("sitecourseid", "dn")
    chapter = chapters(chapter_dim(spark, data_dir, f).select("chapterid", "dn"))
    major = major_dim(spark, data_dir, f).select("majorid", "dn")
    paper = paper_dim(spark, data_dir, f).select("paperviewid", "paperviewname", "dn")
    question = question_dim(spark, data_dir, f).select("questionid", "dn")
    return (ans.join(course, ["sitecourseid", "dn"]).join(chapter, ["chapterid", "dn"])
            .join(major, ["majorid", "dn"]).join(paper, ["paperviewid", "dn"]).join(question, ["questionid", "dn"]))


def _mean(name: str, type_: str):
    """Mean of a value over all repeats of the answers that have it."""
    value = F.col(name).cast("decimal(11,1)")
    total, count = F.sum(value * F.col("repeats")), F.sum(F.when(value.isNotNull(), F.col("repeats")))
    return (total.cast("decimal(20,1)") / count.cast("decimal(15,0)")).cast(type_)


def _repeats_where(condition):
    return F.sum(F.when(condition, F.col("repeats")).otherwise(0))


def paper_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper: mean score and time, highest and lowest score."""
    d = _weighted_answers(spark, data_dir)
    return d.groupBy("paperviewid", "paperviewname", "dn").agg(
        F.round(_mean("score", "decimal(8,5)"), 1).cast("decimal(4,1)").alias("avgscore"),
        F.round(_mean("spendtime", "decimal(24,4)"), 1).cast("decimal(10,1)").alias("avgspendtime"),
        F.max("score").alias("maxscore"), F.min("score").alias("minscore"))


def paper_top_users(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Users holding the ``n`` best and ``n`` worst distinct scores of each paper."""
    d = _weighted_answers(spark, data_dir).select("userid", "paperviewid", "dn", "score").distinct()
    keys = ["paperviewid", "dn"]
    top = top_k_per_group(d, keys, [F.col("score").desc()], n, ties="dense_rank", rank_col="rk")
    low = top_k_per_group(d, keys, [F.col("score").asc()], n, ties="dense_rank", rank_col="rk")
    cols = ["paperviewid", "dn", "userid", "score", F.col("rk").cast("int")]
    return (top.select(F.lit("top").alias("side"), *cols)
            .unionByName(low.select(F.lit("low").alias("side"), *cols)))


BANDS = [("0-20", 0, 20), ("20-40", 20, 40), ("40-60", 40, 60), ("60-80", 60, 80), ("80-100", 80, 100)]


def score_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper, the users in each score band as a numerically sorted comma list."""
    s = F.col("score")
    band = None
    for name, lo, hi in BANDS:
        cond = ((s >= lo) if lo == 0 else (s > lo)) & (s <= hi)
        band = F.when(cond, name) if band is None else band.when(cond, name)
    d = (_weighted_answers(spark, data_dir).withColumn("band", band).where(F.col("band").isNotNull())
         .select("paperviewid", "dn", "band", "userid").distinct())
    return d.groupBy("paperviewid", "dn", "band").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("userid")), lambda u: u.cast("string")), ",")
        .alias("userids"))


def paper_pass_rate(spark: SparkSession, data_dir: str, include_one_sided: bool = False) -> DataFrame:
    """Per paper: answers scoring above 60, the others, and the pass share."""
    d = _weighted_answers(spark, data_dir)
    agg = d.groupBy("paperviewid", "dn").agg(_repeats_where(F.col("score") > 60).alias("passes"),
                                             _repeats_where(F.col("score") <= 60).alias("fails"))
    if not include_one_sided:
        agg = agg.where((F.col("passes") > 0) & (F.col("fails") > 0))
    return agg.withColumn("rate", ratio("passes", F.col("passes") + F.col("fails")))


def question_error_rate(spark: SparkSession, data_dir: str, include_one_sided: bool = False) -> DataFrame:
    """Per question: wrong and right answers and the error share."""
    d = _weighted_answers(spark, data_dir)
    agg = d.groupBy("questionid", "dn").agg(_repeats_where(F.col("istrue") == "0").alias("errors"),
                                            _repeats_where(F.col("istrue") == "1").alias("rights"))
    if not include_one_sided:
        agg = agg.where((F.col("errors") > 0) & (F.col("rights") > 0))
    return agg.withColumn("rate", ratio("errors", F.col("errors") + F.col("rights")))


_FEED = "(SELECT DISTINCT trim(line) AS line FROM edu_ods WHERE feed = '{name}' AND json_valid(trim(line)) AND starts_with(trim(line), '{{'))"

COURSE_DIM_SQL = f"""
WITH sc AS (SELECT (line->>'sitecourseid')::INT AS sitecourseid, (line->>'siteid')::INT AS siteid,
                   (line->>'courseid')::INT AS courseid, line->>'sitecoursename' AS sitecoursename, line->>'dn' AS dn
            FROM {_FEED.format(name='QzSiteCourse')}),
c AS (SELECT (line->>'courseid')::INT AS courseid, line->>'coursename' AS coursename, (line->>'majorid')::INT AS majorid,
             line->>'dn' AS dn FROM {_FEED.format(name='QzCourse')}),
s AS (SELECT (line->>'courseid')::INT AS courseid, (line->>'edusubjectid')::INT AS edusubjectid,
             (line->>'courseeduid')::INT AS courseeduid, line->>'dn' AS dn FROM {_FEED.format(name='QzCourseEduSubject')})
SELECT sitecourseid, siteid, courseid, sitecoursename, coursename, majorid, edusubjectid, courseeduid, dn
FROM sc JOIN c USING (courseid, dn) JOIN s USING (courseid, dn)
"""


def _col(field: str, type_: str | None = None) -> str:
    v = f"json_extract_string(line, '$.{field}')"
    return f"TRY_CAST(trim({v}) AS {type_}) AS {field}" if type_ else f"{v} AS {field}"


def _typed_feed(name: str, fields: list[tuple[str, str | None]]) -> str:
    return f"(SELECT {', '.join(_col(f, t) for f, t in fields)} FROM {_FEED.format(name=name)})"


ANSWER_DETAIL_SQL = f"""
WITH ch AS (SELECT c.chapterid, c.dn FROM {_typed_feed('QzChapter', [('chapterid', 'INT'), ('chapterlistid', 'INT'), ('dn', None)])} c
            JOIN {_typed_feed('QzChapterList', [('chapterlistid', 'INT'), ('dn', None)])} l USING (chapterlistid, dn)
            JOIN {_typed_feed('QzPoint', [('pointid', 'INT'), ('chapterid', 'INT'), ('dn', None)])} p USING (chapterid, dn)
            JOIN {_typed_feed('QzPointQuestion', [('pointid', 'INT'), ('dn', None)])} q USING (pointid, dn)),
co AS (SELECT s.sitecourseid, s.dn FROM {_typed_feed('QzSiteCourse', [('sitecourseid', 'INT'), ('courseid', 'INT'), ('dn', None)])} s
       JOIN {_typed_feed('QzCourse', [('courseid', 'INT'), ('dn', None)])} c USING (courseid, dn)
       JOIN {_typed_feed('QzCourseEduSubject', [('courseid', 'INT'), ('dn', None)])} e USING (courseid, dn)),
ma AS (SELECT m.majorid, m.dn FROM {_typed_feed('QzMajor', [('majorid', 'INT'), ('siteid', 'INT'), ('businessid', 'INT'), ('dn', None)])} m
       JOIN {_typed_feed('QzWebsite', [('siteid', 'INT'), ('dn', None)])} w USING (siteid, dn)
       JOIN {_typed_feed('QzBusiness', [('businessid', 'INT'), ('dn', None)])} b USING (businessid, dn)),
pa AS (SELECT v.paperviewid, v.paperviewname, v.dn
       FROM {_typed_feed('QzPaperView', [('paperviewid', 'INT'), ('paperid', 'INT'), ('paperviewname', None), ('dn', None)])} v
       LEFT JOIN {_typed_feed('QzCenterPaper', [('paperviewid', 'INT'), ('centerid', 'INT'), ('dn', None)])} cp USING (paperviewid, dn)
       LEFT JOIN {_typed_feed('QzCenter', [('centerid', 'INT'), ('dn', None)])} ce USING (centerid, dn)
       JOIN {_typed_feed('QzPaper', [('paperid', 'INT'), ('dn', None)])} p USING (paperid, dn)),
qu AS (SELECT q.questionid, q.dn FROM {_typed_feed('QzQuestion', [('questionid', 'INT'), ('questypeid', 'INT'), ('dn', None)])} q
       JOIN {_typed_feed('QzQuestionType', [('questypeid', 'INT'), ('dn', None)])} t USING (questypeid, dn)),
an AS {_typed_feed('QzMemberPaperQuestion', [('userid', 'BIGINT'), ('paperviewid', 'INT'), ('chapterid', 'INT'),
                                             ('sitecourseid', 'INT'), ('majorid', 'INT'), ('questionid', 'INT'),
                                             ('useranswer', None), ('istrue', None), ('score', 'DECIMAL(4,1)'),
                                             ('spendtime', 'INT'), ('lasttime', 'TIMESTAMP'), ('dt', None), ('dn', None)])}
SELECT an.userid, an.paperviewid, pa.paperviewname, an.chapterid, an.sitecourseid, an.majorid, an.questionid,
       an.useranswer, an.istrue, an.score, an.spendtime, an.lasttime, an.dt, an.dn
FROM an JOIN co USING (sitecourseid, dn) JOIN ch USING (chapterid, dn) JOIN ma USING (majorid, dn)
JOIN pa USING (paperviewid, dn) JOIN qu USING (questionid, dn)
"""

PAPER_SCORE_STATS_SQL = f"""
SELECT paperviewid, paperviewname, dn, round(avg(score), 1)::DECIMAL(4,1), round(avg(spendtime), 1)::DECIMAL(10,1),
       max(score), min(score)
FROM ({ANSWER_DETAIL_SQL}) GROUP BY 1, 2, 3
"""

QUESTION_ERROR_RATE_SQL = f"""
SELECT questionid, dn, errors, rights, round(errors / (errors + rights), 2)::DECIMAL(4,2) AS rate FROM (
  SELECT questionid, dn, count(*) FILTER (WHERE istrue = '0') AS errors, count(*) FILTER (WHERE istrue = '1') AS rights
  FROM ({ANSWER_DETAIL_SQL}) GROUP BY 1, 2) WHERE errors > 0 AND rights > 0
"""

PAPER_PASS_RATE_SQL = f"""
SELECT paperviewid, dn, passes, fails, round(passes / (passes + fails), 2)::DECIMAL(4,2) AS rate FROM (
  SELECT paperviewid, dn, count(*) FILTER (WHERE score > 60) AS passes, count(*) FILTER (WHERE score <= 60) AS fails
  FROM ({ANSWER_DETAIL_SQL}) GROUP BY 1, 2) WHERE passes > 0 AND fails > 0
"""

SCORE_SEGMENTS_SQL = f"""
WITH b AS (SELECT DISTINCT paperviewid, dn, userid,
                  CASE WHEN score >= 0 AND score <= 20 THEN '0-20' WHEN score > 20 AND score <= 40 THEN '20-40'
                       WHEN score > 40 AND score <= 60 THEN '40-60' WHEN score > 60 AND score <= 80 THEN '60-80'
                       WHEN score > 80 AND score <= 100 THEN '80-100' END AS band
           FROM ({ANSWER_DETAIL_SQL}))
SELECT paperviewid, dn, band, string_agg(userid::VARCHAR, ',' ORDER BY userid) AS userids
FROM b WHERE band IS NOT NULL GROUP BY 1, 2, 3
"""

PAPER_TOP_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT userid, paperviewid, dn, score FROM ({ANSWER_DETAIL_SQL})),
r AS (SELECT *, dense_rank() OVER (PARTITION BY paperviewid, dn ORDER BY score DESC) AS top_rk,
             dense_rank() OVER (PARTITION BY paperviewid, dn ORDER BY score) AS low_rk FROM d)
SELECT 'top' AS side, paperviewid, dn, userid, score, top_rk::INT FROM r WHERE top_rk <= 3
UNION ALL
SELECT 'low', paperviewid, dn, userid, score, low_rk::INT FROM r WHERE low_rk <= 3
"""
