"""Reference SQL (DuckDB dialect) for the generated tables over the views
``nation`` and ``part``."""

NUMBER_COMBINATIONS_SQL = """
WITH n AS (SELECT n_nationkey AS v FROM nation)
SELECT a.v AS k1, b.v AS k2, c.v AS k3, d.v AS k4, e.v AS k5
FROM n a, n b, n c, n d, n e
WHERE a.v < b.v AND b.v < c.v AND c.v < d.v AND d.v < e.v
"""

NUMBER_PERMUTATIONS_SQL = """
WITH n AS (SELECT n_nationkey AS v FROM nation)
SELECT a.v AS k1, b.v AS k2, c.v AS k3
FROM n a, n b, n c
WHERE a.v <> b.v AND a.v <> c.v AND b.v <> c.v
"""

NUMBER_RANGE_SQL = """
SELECT p_partkey, i, value FROM (
  SELECT p_partkey, p_retailprice, i, 0.0::DOUBLE + i * 23.3::DOUBLE AS value
  FROM (SELECT p_partkey, p_retailprice,
               unnest(range(0, CAST(floor((p_retailprice - 0.0::DOUBLE) / 23.3::DOUBLE) AS BIGINT) + 2)) AS i
        FROM part WHERE isfinite(p_retailprice) AND p_retailprice >= 0.0))
WHERE value <= p_retailprice
"""

PYTHAGOREAN_TRIPLES_SQL = """
WITH v AS (SELECT DISTINCT CAST(p_partkey AS BIGINT) AS v FROM part WHERE p_partkey >= 1)
SELECT a.v AS x, b.v AS y, c.v AS z
FROM v a, v b, v c
WHERE a.v * a.v + b.v * b.v = c.v * c.v
"""
