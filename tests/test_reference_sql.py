"""Every job with reference SQL returns the same rows as that SQL at sf0.01."""

import pytest

from compare import assert_same, rows_of_duck, rows_of_spark
from tessera.plans import oracles
from tessera.plans.registry import JOBS

SQL = oracles.reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, root, duck, name):
    df = JOBS[name](spark, root)
    ref_sql = SQL[name]
    ref_cols = [d[0] for d in duck.execute(ref_sql).description]
    assert df.columns == ref_cols
    assert_same(rows_of_spark(df), rows_of_duck(duck, ref_sql))
