"""Each query with reference SQL returns exactly what DuckDB returns."""

import pytest

from orderlake.plans import catalog
from orderlake.plans.oracle import ORACLE_SQL
from tests.compare import diff, duck_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_oracle(spark, data_dir, name, scale):
    base = f"{data_dir}/{scale}"
    df = getattr(catalog, name)(spark, base)
    cols, expected = duck_rows(base, ORACLE_SQL[name])
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
