"""Every job with expected-result SQL must return exactly what the SQL states, on
the regular tables and on the small tables with nulls and repeated rows."""

import os

import pytest

from credence.plans import catalog, oracle

from tests.compare import assert_frames_match, duck
from tests.conftest import data_root

NAMES = oracle.sql_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    expected = duck(base, oracle.sql_for(name))
    actual = catalog.JOBS[name](spark, base).toPandas()
    assert_frames_match(actual, expected, keys=catalog.KEYS.get(name))
