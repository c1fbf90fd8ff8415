import pytest

from sparkfold.plans import census, census_sql
from tests.oracle import assert_same

CASES = [
    ("census_ingest", census.census_ingest, census_sql.CENSUS_INGEST_SQL, False),
    ("census_quality_report", census.census_quality_report, census_sql.CENSUS_QUALITY_REPORT_SQL, False),
    ("county_lookup_ingest", census.county_lookup_ingest, census_sql.COUNTY_LOOKUP_INGEST_SQL, False),
    ("read_census_files", census.read_census_files, census_sql.READ_CENSUS_FILES_SQL, False),
    ("county_year_totals", census.county_year_totals, census_sql.COUNTY_YEAR_TOTALS_SQL, False),
    ("state_year_totals", census.state_year_totals, census_sql.STATE_YEAR_TOTALS_SQL, False),
    ("census_global_totals", census.census_global_totals, census_sql.CENSUS_GLOBAL_TOTALS_SQL, False),
    ("sorted_county_totals", census.sorted_county_totals, census_sql.SORTED_COUNTY_TOTALS_SQL, True),
    ("county_yearly_series", census.county_yearly_series, census_sql.COUNTY_YEARLY_SERIES_SQL, False),
    ("population_subtotals", census.population_subtotals, census_sql.POPULATION_SUBTOTALS_SQL, True),
    ("county_growth", census.county_growth, census_sql.COUNTY_GROWTH_SQL, True),
    ("county_growth_by_state", census.county_growth_by_state, census_sql.COUNTY_GROWTH_BY_STATE_SQL, False),
    ("county_period_growth", census.county_period_growth, census_sql.COUNTY_PERIOD_GROWTH_SQL, False),
    ("growth_summary_1969", census.growth_summary_1969, census_sql.GROWTH_SUMMARY_1969_SQL, True),
    ("growth_summary_2001", census.growth_summary_2001, census_sql.GROWTH_SUMMARY_2001_SQL, True),
    ("county_sex_ratio", census.county_sex_ratio, census_sql.COUNTY_SEX_RATIO_SQL, True),
    ("state_growth_summary", census.state_growth_summary, census_sql.STATE_GROWTH_SUMMARY_SQL, False),
    ("population_age_profile", census.population_age_profile, census_sql.POPULATION_AGE_PROFILE_SQL, False),
    ("state_sex_ratio", census.state_sex_ratio, census_sql.STATE_SEX_RATIO_SQL, False),
    ("county_white_share", census.county_white_share, census_sql.COUNTY_WHITE_SHARE_SQL, True),
    ("county_black_share", census.county_black_share, census_sql.COUNTY_BLACK_SHARE_SQL, True),
    ("lookup_join", census.lookup_join, census_sql.LOOKUP_JOIN_SQL, False),
    ("drop_columns", census.drop_columns, census_sql.DROP_COLUMNS_SQL, False),
    ("filter_rows", census.filter_rows, census_sql.FILTER_ROWS_SQL, False),
    ("line_text_functions", census.line_text_functions, census_sql.LINE_TEXT_FUNCTIONS_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_census_query_matches_sql(spark, request, folder, name, query, sql, ordered):
    root = request.getfixturevalue(folder)
    assert_same(query(spark, root), root, sql, ordered=ordered)
