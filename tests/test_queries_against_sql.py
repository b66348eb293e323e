"""Check each query that has reference SQL against the result of running that SQL in DuckDB."""

import pytest

from postlens.queries import (
    accounts,
    coverage,
    curation,
    evaluation,
    profiles,
    sampling,
    scoring,
    storage,
    streams,
    text,
)
from tests.support import assert_matches_sql

MODULES = (
    accounts,
    coverage,
    curation,
    evaluation,
    profiles,
    sampling,
    scoring,
    storage,
    text,
)
SQL_BY_QUERY = {
    getattr(module, name.removesuffix("_SQL").lower()): sql
    for module in MODULES
    for name, sql in vars(module).items()
    if name.endswith("_SQL") and name != "HEAVY_ACCOUNTS_SQL"
} | {
    accounts.approx_heavy_accounts: accounts.HEAVY_ACCOUNTS_SQL,
    streams.stream_verified_posts: streams.VERIFIED_CORPUS_SQL,
    streams.stream_score_posts: streams.POST_SCORES_SQL,
    streams.stream_hourly_counts: streams.HOURLY_COUNTS_SQL,
    streams.stream_posts_per_account: streams.ACCOUNT_TOTALS_SQL,
}


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
