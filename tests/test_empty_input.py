"""Every analysis runs on empty tables and gives its documented empty result."""

import inspect
import os

import pytest

from tagpulse.plans import catalog
from tagpulse.sources.tables import TABLE_SCHEMAS

NAMES = sorted(n for n, f in inspect.getmembers(catalog, inspect.isfunction)
               if not n.startswith("_") and f.__module__ == catalog.__name__)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_runs_on_empty_tables(spark, empty_dir, name):
    rows = getattr(catalog, name)(spark, empty_dir).collect()
    if name == "tag_count":
        assert [tuple(r) for r in rows] == [(0,)]
    elif name.endswith("_overall"):
        assert [tuple(r) for r in rows] == [(None, None)]
    elif name == "dump_validation_summary":
        assert sorted(r.lines for r in rows) == [0] * 5
    elif name in ("ingest_dump_tables",):
        assert sorted(r.rows for r in rows) == [0, 0, 0]
    elif name.startswith("trend_report"):
        assert len(rows) == 15
    else:
        assert rows == []
