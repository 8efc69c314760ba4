"""Every job that has reference SQL returns exactly what the SQL returns, on clean and odd data."""

import importlib
import os
import pkgutil

import pytest

import inflow.plans
from tests.oracle import compare


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(inflow.plans.__path__):
        module = importlib.import_module(f"inflow.plans.{mod.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if job is not None:
                    out.append(pytest.param(job, getattr(module, attr), id=job.__name__))
    return out


PAIRS = _pairs()


def test_reference_sql_found():
    assert len(PAIRS) >= 30


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_equals_reference_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    ok, msg = compare(job(spark, path), path, sql)
    assert ok, msg
