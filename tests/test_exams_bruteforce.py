"""Exam dimensions, answer detail and pass rates against pandas joins of the parsed feeds."""

import decimal
import json
import os

import pandas as pd

from strata.plans import exams


def _feeds(data_dir):
    ods = pd.read_parquet(os.path.join(data_dir, "edu_ods.parquet"))

    def feed(name, ints):
        rows = []
        for line in {x.strip() for x in ods[ods.feed == name].line.dropna()}:
            try:
                j = json.loads(line)
            except ValueError:
                continue
            if isinstance(j, dict):
                rows.append(j)
        df = pd.DataFrame(rows)
        for c in ints:
            df[c] = pd.to_numeric(df[c], errors="coerce").astype("Int64")
        return df
    return feed


def test_answer_detail_and_rates(spark, small):
    f = _feeds(small)
    chap = (f("QzChapter", ["chapterid", "chapterlistid"])[["chapterid", "chapterlistid", "dn"]]
            .merge(f("QzChapterList", ["chapterlistid"])[["chapterlistid", "dn"]], on=["chapterlistid", "dn"])
            .merge(f("QzPoint", ["pointid", "chapterid"])[["pointid", "chapterid", "dn"]], on=["chapterid", "dn"])
            .merge(f("QzPointQuestion", ["pointid"])[["pointid", "dn"]], on=["pointid", "dn"]))
    course = (f("QzSiteCourse", ["sitecourseid", "courseid"])[["sitecourseid", "courseid", "dn"]]
              .merge(f("QzCourse", ["courseid"])[["courseid", "dn"]], on=["courseid", "dn"])
              .merge(f("QzCourseEduSubject", ["courseid"])[["courseid", "dn"]], on=["courseid", "dn"]))
    major = (f("QzMajor", ["majorid", "siteid", "businessid"])[["majorid", "siteid", "businessid", "dn"]]
             .merge(f("QzWebsite", ["siteid"])[["siteid", "dn"]], on=["siteid", "dn"])
             .merge(f("QzBusiness", ["businessid"])[["businessid", "dn"]], on=["businessid", "dn"]))
    paper = (f("QzPaperView", ["paperviewid", "paperid"])[["paperviewid", "paperid", "paperviewname", "dn"]]
             .merge(f("QzCenterPaper", ["paperviewid", "centerid"])[["paperviewid", "centerid", "dn"]],
                    on=["paperviewid", "dn"], how="left")
             .merge(f("QzCenter", ["centerid"])[["centerid", "dn"]], on=["centerid", "dn"], how="left")
             .merge(f("QzPaper", ["paperid"])[["paperid", "dn"]], on=["paperid", "dn"]))
    ques = (f("QzQuestion", ["questionid", "questypeid"])[["questionid", "questypeid", "dn"]]
            .merge(f("QzQuestionType", ["questypeid"])[["questypeid", "dn"]], on=["questypeid", "dn"]))
    ans = f("QzMemberPaperQuestion", ["userid", "paperviewid", "chapterid", "sitecourseid", "questionid", "majorid"])
    det = (ans.drop(columns=["paperid"]).merge(course[["sitecourseid", "dn"]], on=["sitecourseid", "dn"])
           .merge(chap[["chapterid", "dn"]], on=["chapterid", "dn"])
           .merge(major[["majorid", "dn"]], on=["majorid", "dn"])
           .merge(paper[["paperviewid", "dn"]], on=["paperviewid", "dn"])
           .merge(ques[["questionid", "dn"]], on=["questionid", "dn"]))
    assert exams.chapter_dim(spark, small).count() == len(chap)
    assert exams.paper_dim(spark, small).count() == len(paper)
    assert exams.answer_detail(spark, small).count() == len(det)
    det["s"] = det.score.map(lambda x: decimal.Decimal(x).quantize(decimal.Decimal("0.1"),
                                                                   rounding=decimal.ROUND_HALF_UP))
    want = {}
    for (p, dn), g in det.groupby(["paperviewid", "dn"]):
        passes, fails = int((g.s > 60).sum()), int((g.s <= 60).sum())
        if passes and fails:
            rate = (decimal.Decimal(passes) / (passes + fails)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
            want[(int(p), dn)] = (passes, fails, rate)
    got = {(r.paperviewid, r.dn): (r.passes, r.fails, r.rate) for r in exams.paper_pass_rate(spark, small).collect()}
    assert got == want
