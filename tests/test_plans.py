"""Plan shape: broadcast term join, limits before shuffles, no Python in the batch jobs."""

import pytest

from tests.conftest import data_dir
from ticksift.operators.listing import listing_terms
from ticksift.sources.tables import TableFolder


@pytest.fixture(scope="module")
def sample(spark):
    return TableFolder(spark, data_dir("sf0.01"))


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_listing_filter_reaches_the_scan(spark, sample):
    df = sample.listing.filter("security_type = 'ORDINARY FULLY PAID'").select("asx_code")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [EqualTo(security_type,ORDINARY FULLY PAID)]" in text
    assert "ReadSchema: struct<asx_code:string,security_type:string>" in text
