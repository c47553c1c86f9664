"""Jobs whose rows may nearly all share one key. All rows here are made up for the tests."""

import random

from strata.plans import advertising, payments


def test_one_transaction_id_with_many_payments_and_receipts(spark, tmp_path):
    rng = random.Random(4)
    pays = [(i, rng.choice(("pay", " PAY ")), "t", rng.randrange(2000)) for i in range(300)] + [(900, "pay", "t", None)]
    receipts = [("t", f"c{i}", rng.randrange(2000)) for i in range(300)] + [("t", "late", None), (None, "none", 5)]
    spark.createDataFrame(pays, "order_id long, event_type string, tx_id string, ts long").write.parquet(f"{tmp_path}/order_events.parquet")
    spark.createDataFrame(receipts, "tx_id string, channel string, ts long").write.parquet(f"{tmp_path}/receipts.parquet")
    pairs = {(o, c) for o, _, t, p in pays for x, c, r in receipts if t == x and None not in (p, r) and p - 3 <= r <= p + 5}
    want = ([("matched", *pair) for pair in pairs]
            + [("unmatched_pay", o, None) for o, *_ in pays if o not in {o for o, _ in pairs}]
            + [("unmatched_receipt", None, c) for _, c, _ in receipts if c not in {c for _, c in pairs}])
    got = [(r.kind, r.order_id, r.channel) for r in payments.tx_reconcile(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_clicks_beyond_the_limit_go_before_the_shuffle(spark, tiny):
    plan = advertising.passed_clicks(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange"):]
    assert "WindowGroupLimit" in below and "Join" not in plan
