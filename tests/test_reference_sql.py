"""Every report with reference SQL returns exactly what the SQL returns, on two scales."""

from __future__ import annotations

import os

import pytest

from keelson.plans import installs, log, membership, store_calls
from keelson.plans.reference_sql import names, reference_sql
from tests.conftest import data_dir
from tests.frames import assert_same, duck

MODULES = [installs, log, membership, store_calls]


def report(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            return fn
    raise LookupError(name)


SCALES = ["sf0.001", "sf0.01"]
#: A small copy of the tables with nulls, repeated rows and repeated keys, when present.
ODD = "odd"


@pytest.mark.parametrize("scale", SCALES + [ODD])
@pytest.mark.parametrize("name", names())
def test_report_matches_reference_sql(spark, name, scale):
    root = os.path.join(data_dir(), scale)
    if scale == ODD and not os.path.isdir(root):
        pytest.skip("no odd tables in the data folder")
    df = report(name)(spark, root)
    assert_same(df, duck(root), reference_sql(name))
