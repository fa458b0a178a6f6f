"""Reference SQL for the revenue-export jobs, written for DuckDB.

Each constant states in plain SQL what the job of the same name returns, over
the tables registered as views under their names.  They are test oracles for
the Spark plans, not what runs in production.  ``round2`` is spelled
``printf('%.2f', x)::DOUBLE + 0.0``, which rounds the exact binary value half
to even like the Spark expression.
"""

NUMERIC_VALUES_CTE = """
v AS (
  SELECT 'customer_id' AS name, CAST(customer_id AS DOUBLE) AS value FROM revenue_records
  UNION ALL SELECT 'revenue', revenue FROM revenue_records
  UNION ALL SELECT 'margin_ratio', margin_ratio FROM revenue_records
  UNION ALL SELECT 'order_count', CAST(order_count AS DOUBLE) FROM revenue_records
  UNION ALL SELECT 'units_sold', CAST(units_sold AS DOUBLE) FROM revenue_records
  UNION ALL SELECT 'credit_limit', CAST(credit_limit AS DOUBLE) FROM revenue_records
  UNION ALL SELECT 'legacy_score', legacy_score FROM revenue_records
),
nv AS (SELECT name, value FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
names AS (SELECT * FROM (VALUES ('customer_id'), ('revenue'), ('margin_ratio'), ('order_count'),
                                ('units_sold'), ('credit_limit'), ('legacy_score')) t(name))
"""

TABLE_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(14 AS INTEGER) AS column_count FROM revenue_records
"""

MISSING_COUNTS_SQL = """
WITH m AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE customer_id IS NULL) AS c0,
    count(*) FILTER (WHERE name IS NULL) AS c1,
    count(*) FILTER (WHERE revenue IS NULL OR isnan(revenue)) AS c2,
    count(*) FILTER (WHERE margin_ratio IS NULL OR isnan(margin_ratio)) AS c3,
    count(*) FILTER (WHERE order_count IS NULL) AS c4,
    count(*) FILTER (WHERE units_sold IS NULL) AS c5,
    count(*) FILTER (WHERE is_active IS NULL) AS c6,
    count(*) FILTER (WHERE opted_in IS NULL) AS c7,
    count(*) FILTER (WHERE country IS NULL) AS c8,
    count(*) FILTER (WHERE recorded_at IS NULL) AS c9,
    count(*) FILTER (WHERE credit_limit IS NULL) AS c10,
    count(*) FILTER (WHERE legacy_score IS NULL OR isnan(legacy_score)) AS c11,
    count(*) FILTER (WHERE tags IS NULL) AS c12,
    count(*) FILTER (WHERE notes IS NULL) AS c13
  FROM revenue_records),
u AS (
  UNPIVOT m ON c0, c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13 INTO NAME col VALUE missing_count)
SELECT CAST(substr(col, 2) AS INTEGER) AS position,
       ['customer_id', 'name', 'revenue', 'margin_ratio', 'order_count', 'units_sold', 'is_active',
        'opted_in', 'country', 'recorded_at', 'credit_limit', 'legacy_score', 'tags', 'notes']
         [CAST(substr(col, 2) AS INTEGER) + 1] AS name,
       CAST(missing_count AS BIGINT) AS missing_count,
       CASE WHEN n > 0 THEN printf('%.2f', missing_count / n * 100)::DOUBLE + 0.0 ELSE 0.0 END
         AS missing_percentage
FROM u
"""

NUMERIC_RANGE_SQL = (
    "WITH "
    + NUMERIC_VALUES_CTE
    + """
SELECT names.name, min(value) AS minimum, max(value) AS maximum
FROM names LEFT JOIN nv USING (name) GROUP BY names.name
"""
)

NUMERIC_MEAN_SQL = (
    "WITH "
    + NUMERIC_VALUES_CTE
    + """,
a AS (SELECT names.name, avg(value) AS m FROM names LEFT JOIN nv USING (name) GROUP BY names.name)
SELECT name, CASE WHEN isfinite(m) THEN printf('%.2f', m)::DOUBLE + 0.0 ELSE m END AS mean FROM a
"""
)

NUMERIC_QUARTILES_SQL = (
    "WITH "
    + NUMERIC_VALUES_CTE
    + """,
s AS (SELECT name, value, row_number() OVER (PARTITION BY name ORDER BY value) - 1 AS r,
             count(*) OVER (PARTITION BY name) AS n FROM nv),
q AS (SELECT DISTINCT name, n, p, (n - 1) * p AS h FROM s, (VALUES (0.25::DOUBLE), (0.75::DOUBLE)) t(p)),
ab AS (SELECT q.name, q.p, q.h - floor(q.h) AS t,
              max(CASE WHEN s.r = floor(q.h) THEN s.value END) AS a,
              max(CASE WHEN s.r = ceil(q.h) THEN s.value END) AS b
       FROM q JOIN s USING (name) GROUP BY ALL),
qv AS (SELECT name, p, CASE WHEN t < 0.5 THEN a + (b - a) * t ELSE b - (b - a) * (1 - t) END AS x FROM ab),
r AS (SELECT name, p, CASE WHEN isfinite(x) THEN printf('%.2f', x)::DOUBLE + 0.0 ELSE x END AS x FROM qv)
SELECT names.name,
       max(CASE WHEN p = 0.25 THEN x END) AS first_quartile,
       max(CASE WHEN p = 0.75 THEN x END) AS third_quartile
FROM names LEFT JOIN r USING (name) GROUP BY names.name
"""
)

DUPLICATE_ROWS_SQL = """
WITH g AS (
  SELECT count(*) AS k FROM (
    SELECT customer_id, name, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
           CASE WHEN isnan(margin_ratio) THEN NULL ELSE margin_ratio END AS margin_ratio,
           order_count, units_sold, is_active, opted_in, country, recorded_at, credit_limit,
           CASE WHEN isnan(legacy_score) THEN NULL ELSE legacy_score END AS legacy_score, tags, notes
    FROM revenue_records)
  GROUP BY customer_id, name, revenue, margin_ratio, order_count, units_sold, is_active, opted_in,
           country, recorded_at, credit_limit, legacy_score, tags, notes)
SELECT CAST(coalesce(sum(k - 1), 0) AS BIGINT) AS duplicate_row_count,
       CASE WHEN sum(k) > 0 THEN printf('%.2f', sum(k - 1) / sum(k) * 100)::DOUBLE + 0.0 ELSE 0.0 END
         AS duplicate_percentage
FROM g
"""
