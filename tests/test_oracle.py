"""Every job that has reference SQL beside it equals that SQL, run by DuckDB over the same tables."""

import importlib
import pkgutil

import pytest

import oracle
import strata.plans

CASES = []
for info in pkgutil.iter_modules(strata.plans.__path__):
    mod = importlib.import_module(f"strata.plans.{info.name}")
    for attr in dir(mod):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            fn = attr[: -len("_SQL")].lower()
            if hasattr(mod, fn):
                CASES.append((info.name, fn))

# Jobs whose output is large enough to dominate the suite run on the smallest tables only.
HEAVY = {"ad_clicks_by_province", "hot_pages"}


@pytest.mark.parametrize("module,name", sorted(CASES))
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, module, name, which):
    data_dir = request.getfixturevalue(which)
    mod = importlib.import_module(f"strata.plans.{module}")
    got = oracle.rows_of_spark(getattr(mod, name)(spark, data_dir))
    want = oracle.rows_of_sql(oracle.duck(data_dir), getattr(mod, name.upper() + "_SQL"))
    assert not oracle.diff(got, want), oracle.diff(got, want)


def test_enough_cases():
    assert len(CASES) >= 30
