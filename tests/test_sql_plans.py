"""Every job that has expected-result SQL returns exactly the rows of that SQL."""

import importlib

import pytest

from tests.compare import assert_same_rows, duck

MODULES = ["feedcast.plans.preparation", "feedcast.plans.messages", "feedcast.plans.reports",
           "feedcast.plans.modelling", "feedcast.plans.repair", "feedcast.streaming.archive", "feedcast.streaming.smoothing"]


def _cases():
    out = []
    for name in MODULES:
        try:
            mod = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper() and not attr.startswith("_"):
                job = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(mod, attr), id=attr[: -len("_SQL")].lower()))
    return out


CASES = _cases()


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_sf001(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_odd(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)
