"""Market, talk and population jobs equal their reference SQL."""

import pytest

from sparkfold.plans import markets, markets_sql, population, population_sql, streams, talk, talk_sql
from tests.oracle import assert_same

CASES = [
    (markets.price_history, markets_sql.PRICE_HISTORY_SQL),
    (markets.benchmark_co_movement, markets_sql.BENCHMARK_CO_MOVEMENT_SQL),
    (talk.mention_bursts, talk_sql.MENTION_BURSTS_SQL),
    (talk.mention_event_study, talk_sql.MENTION_EVENT_STUDY_SQL),
    (talk.message_campaigns, talk_sql.MESSAGE_CAMPAIGNS_SQL),
    (streams.trending_ticker_stream, talk_sql.TRENDING_TICKERS_SQL),
    (population.population_projection, population_sql.POPULATION_PROJECTION_SQL),
    (population.county_match_audit, population_sql.COUNTY_MATCH_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["tiny", "sf001", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same(query(spark, root), root, sql)
