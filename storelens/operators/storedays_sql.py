"""DuckDB SQL stating the store-day table built from the legacy feeds (see ``storedays``)."""


def _silver(feed: str, day: str) -> str:
    return (f"(SELECT DISTINCT * FROM {feed} WHERE {day} IN (SELECT full_date FROM dim_date) "
            "AND store_id IN (SELECT store_id FROM dim_store))")


STORE_DAYS_SQL = f"""
WITH s AS (SELECT store_id, transaction_date AS day, sum(quantity * unit_price) AS v
           FROM {_silver('pos_feed', 'transaction_date')}
           WHERE transaction_type IS NULL OR upper(trim(transaction_type)) <> 'VOID' GROUP BY ALL),
l AS (SELECT store_id, shift_date AS day, max(total_labour_cost) AS c, max(actual_hours) AS h
      FROM {_silver('shift_log', 'shift_date')} GROUP BY ALL),
x AS (SELECT store_id, shrinkage_date AS day, sum(shrinkage_value) AS v
      FROM {_silver('loss_log', 'shrinkage_date')} GROUP BY ALL)
SELECT CAST(store_id AS BIGINT) AS store_id, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id,
       s.v AS net_sales, l.c AS labour_cost, l.h AS hours_worked, x.v AS shrinkage_gbp
FROM s FULL JOIN l USING (store_id, day) FULL JOIN x USING (store_id, day)
"""
