"""Every query with reference SQL returns the same rows as DuckDB over the same raw
tables, on a regular extract and on the extract with nulls, repeats and odd values."""

import pytest

from citylake import jobs
from citylake.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duckdb_for, reference_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duckdb_for(path)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, source, name):
    path, con = source
    df = getattr(jobs, name)(spark, path)
    cols, ref = reference_rows(con, REFERENCE_SQL[name])
    assert df.columns == list(cols)
    extra, missing = diff([tuple(r) for r in df.collect()], ref)
    assert not extra and not missing, (list(extra.items())[:5], list(missing.items())[:5])
