import pytest

from sparkfold.plans import (allocations, allocations_sql, dashboards, numbers, numbers_sql,
                             staff, staff_sql)
from tests.oracle import assert_same

CASES = [
    ("allocation_ingest", allocations.allocation_ingest, allocations_sql.ALLOCATION_INGEST_SQL, False),
    ("allocation_risk", allocations.allocation_risk, allocations_sql.ALLOCATION_RISK_SQL, False),
    ("allocation_return_risk", allocations.allocation_return_risk,
     allocations_sql.ALLOCATION_RETURN_RISK_SQL, False),
    ("row_predicates", allocations.row_predicates, allocations_sql.ROW_PREDICATES_SQL, False),
    ("rank_allocations_by_risk", allocations.rank_allocations_by_risk,
     allocations_sql.RANK_ALLOCATIONS_BY_RISK_SQL, True),
    ("lowest_risk_allocations", allocations.lowest_risk_allocations,
     allocations_sql.LOWEST_RISK_ALLOCATIONS_SQL, True),
    ("staff_ingest", staff.staff_ingest, staff_sql.STAFF_INGEST_SQL, False),
    ("staff_income_script", staff.staff_income_script, staff_sql.STAFF_INCOME_SCRIPT_SQL, False),
    ("map_to", staff.map_to, staff_sql.MAP_TO_SQL, False),
    ("team_dashboard_counts", dashboards.team_dashboard_counts, staff_sql.TEAM_DASHBOARD_COUNTS_SQL, False),
    ("tsv_round_trip", dashboards.tsv_round_trip, staff_sql.TSV_ROUND_TRIP_SQL, False),
    ("number_combinations", numbers.number_combinations, numbers_sql.NUMBER_COMBINATIONS_SQL, False),
    ("number_permutations", numbers.number_permutations, numbers_sql.NUMBER_PERMUTATIONS_SQL, False),
    ("number_range", numbers.number_range, numbers_sql.NUMBER_RANGE_SQL, False),
    ("pythagorean_triples", numbers.pythagorean_triples, numbers_sql.PYTHAGOREAN_TRIPLES_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, name, query, sql, ordered):
    root = request.getfixturevalue(folder)
    assert_same(query(spark, root), root, sql, ordered=ordered)
