"""Every query with a SQL statement of its result returns exactly what DuckDB returns for that SQL."""

from __future__ import annotations

import pytest

from tapsettle.plans import banking, jobs, payments, records
from tapsettle.streaming import ingest as streaming_ingest
from tapsettle.streaming import takings as streaming_takings
from tests.conftest import duck_views
from tests.helpers import bag

# Queries numbered in an order where fully tied rows may swap numbers;
# they are compared without the number and checked for a gap-free 1..n.
TIE_NUMBERED = {"transactions_by_card": "seq", "card_history": "seq", "number_new_rows": "row_id"}


def _cases():
    out = []
    for module in (jobs, banking, payments, records):
        for attr in dir(module):
            name = attr.removesuffix("_SQL").lower()
            if attr.endswith("_SQL") and getattr(getattr(module, name, None), "__module__", None) == module.__name__:
                out.append((name, getattr(module, name), getattr(module, attr)))
    out.append(("streaming_feed_ingest", streaming_ingest.streaming_feed_ingest, streaming_ingest.STREAMING_FEED_INGEST_SQL))
    out.append(("streaming_hourly_takings", streaming_takings.streaming_hourly_takings, streaming_takings.STREAMING_HOURLY_TAKINGS_SQL))
    out.append(("streaming_merchant_takings", streaming_takings.streaming_merchant_takings, streaming_takings.STREAMING_MERCHANT_TAKINGS_SQL))
    return sorted(out)


CASES = _cases()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, folder, name, query, sql):
    root = f"{data_dir}/{folder}"
    got = query(spark, root)
    rel = duck_views(root).sql(sql)
    assert got.columns == rel.columns
    mine, theirs = got.collect(), rel.fetchall()
    if name in TIE_NUMBERED:
        idx = got.columns.index(TIE_NUMBERED[name])
        assert sorted(r[idx] for r in mine) == [r[idx] for r in sorted(theirs, key=lambda r: r[idx])]
        mine = [tuple(v for i, v in enumerate(r) if i != idx) for r in mine]
        theirs = [tuple(v for i, v in enumerate(r) if i != idx) for r in theirs]
    assert bag(mine) == bag(theirs)
