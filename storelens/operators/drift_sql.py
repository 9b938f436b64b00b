"""DuckDB SQL stating the result of the loss drift report, week after week (see ``drift``)."""

SHRINKAGE_DRIFT_SQL = """
WITH RECURSIVE weekly AS (
    SELECT f.store_id, d.full_date - CAST(dayofweek(d.full_date) AS INTEGER) AS week,
           CAST(sum(f.shrinkage_value) AS DOUBLE) AS loss
    FROM fact_shrinkage f JOIN (SELECT DISTINCT date_id, full_date FROM dim_date) d ON f.date_id = d.date_id
    JOIN dim_store s ON f.store_id = s.store_id GROUP BY ALL HAVING loss IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY week) AS i FROM weekly),
normal AS (SELECT store_id, avg(loss) AS m, stddev_samp(loss) AS d FROM numbered WHERE i <= 52 GROUP BY store_id),
drifts AS (
    SELECT store_id, CAST(52 AS BIGINT) AS i, CAST(0 AS DOUBLE) AS drift, CAST(0 AS BIGINT) AS zeros FROM normal WHERE d > 0
    UNION ALL
    SELECT p.store_id, n.i, greatest(0, p.drift + least((n.loss - b.m) / b.d, 3) - 0.5),
           p.zeros + CAST(p.drift + least((n.loss - b.m) / b.d, 3) - 0.5 <= 0 AS BIGINT)
    FROM drifts p JOIN numbered n ON n.store_id = p.store_id AND n.i = p.i + 1 JOIN normal b ON b.store_id = p.store_id)
SELECT p.store_id, min(n.week) AS drift_from, min(n.week) FILTER (p.drift > 5) AS alarm_week, max(n.week) AS drift_to,
       max(p.drift) AS peak_drift, sum(n.loss - b.m) AS excess_gbp
FROM drifts p JOIN numbered n ON n.store_id = p.store_id AND n.i = p.i JOIN normal b ON b.store_id = p.store_id
WHERE p.drift > 0 GROUP BY p.store_id, p.zeros HAVING max(p.drift) > 5
"""
