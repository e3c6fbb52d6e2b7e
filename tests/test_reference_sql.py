"""Every job with a reference SQL query matches it on two table sets."""

import importlib

import pytest

from tests.oracle import compare

MODULES = ["bureau", "previous", "pos_cash", "installments", "credit_card", "application", "scoring", "quality", "fills"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"scorewright.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                yield pytest.param(mod, name, id=f"{m}.{name[:-4].lower()}")


@pytest.mark.parametrize("mod,name", list(_cases()))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, mod, name, which):
    folder = request.getfixturevalue(which)
    job = getattr(mod, name[:-4].lower())
    compare(job(spark, folder), folder, getattr(mod, name))
