"""Physical-plan properties the jobs rely on at scale."""

import importlib

import pytest


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_hot_items_prunes_columns_and_limits_per_window(spark, tiny):
    from strata.plans import clickstream
    text = _formatted(clickstream.hot_items(spark, tiny))
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in text
    assert "WindowGroupLimit" in text
    # Rows of all windows of an item are thinned out before any sort sees them.
    assert "MapInArrow" in text


@pytest.mark.parametrize("module,name", [
    ("advertising", "top_ads_by_province"), ("sessions", "top_sessions_per_category"), ("exams", "paper_top_users")])
def test_top_k_per_group_plans_a_group_limit(spark, tiny, module, name):
    df = getattr(importlib.import_module(f"strata.plans.{module}"), name)(spark, tiny)
    assert "WindowGroupLimit" in _formatted(df)


@pytest.mark.parametrize("module,name", [
    ("clickstream", "hot_items"), ("clickstream", "user_sessions"), ("logins", "login_fail_burst"),
    ("sensors", "rising_reading_alert"), ("exams", "answer_detail"), ("warehouse", "sku_topic"),
    ("applog", "coupon_abuse_alert")])
def test_no_python_in_the_hot_path(spark, tiny, module, name):
    df = getattr(importlib.import_module(f"strata.plans.{module}"), name)(spark, tiny)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_filters_reach_the_scan(spark, tiny):
    from strata.plans import commerce
    text = _formatted(commerce.order_feed(spark, tiny))
    assert "PushedFilters: [IsNotNull(tbl), IsNotNull(op), EqualTo(tbl,order_info), EqualTo(op,insert)]" in text
