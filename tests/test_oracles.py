"""Every analysis that has a DuckDB statement beside it, compared on clean and dirty tables.

A module constant ``NAME_SQL`` states in plain SQL what ``name(tables)`` returns.
"""

import importlib

import pytest

from plushmetrics.sources.tables import load_shop
from tests.compare import assert_same

MODULES = ["analyses", "clauses", "kpis", "traffic", "funnels", "customers", "products", "visits", "quality", "attribution", "facts", "history"]


def _cases():
    cases = []
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(f"plushmetrics.plans.{mod_name}")
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower())
                cases.append(pytest.param(fn, getattr(mod, attr), id=f"{mod_name}.{fn.__name__}"))
    return cases


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", _cases())
def test_matches_sql(spark, request, which, fn, sql):
    path = request.getfixturevalue(which)
    assert_same(fn(load_shop(spark, path)), path, sql)
