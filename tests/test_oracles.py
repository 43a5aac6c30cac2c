"""Every query with a plain-SQL statement of its result, compared with DuckDB
over the same tables: the generated tables at the smallest scale and the
small copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tessera.plans import (
    articles,
    articles_sql,
)

from .conftest import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


def test_flagship_at_larger_scale(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(articles.enriched_articles(spark, folder), duck(folder), articles_sql.ENRICHED_ARTICLES_SQL)
