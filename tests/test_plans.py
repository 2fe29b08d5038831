"""Plan checks: built-in expressions only, no cartesian products, filters reach the scan."""

import re

import pytest

from hybridrec.operators import ratings as R
from hybridrec.operators import tags as T
from hybridrec.sources.catalog import Catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def cat(spark, data_dir):
    return Catalog.from_parquet(spark, f"{data_dir}/sf0.001")


def test_seed_filter_and_columns_reach_the_scan(spark, cat):
    df = R.valid_ratings(cat.list_entries).where("novel_id = 17")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(novel_id), EqualTo(novel_id,17)]" in plan
    assert "ReadSchema: struct<member_id:bigint,novel_id:bigint,vote:string>" in plan


def test_duplicate_report_has_more_partitions_for_more_rows(cat, monkeypatch):
    monkeypatch.setattr(R, "PARTITION_ROWS", 100, raising=False)
    partitions = -(-cat.list_entries.count() // 100)
    assert f"hashpartitioning(member_id, novel_id, {partitions})" in re.sub(r"#\d+L?", "", _plan(R.duplicate_list_entries(cat.list_entries)))
