"""DuckDB SQL stating each incident's value at the last price charged (see ``asof``)."""

LOSS_AT_SELLING_PRICE_SQL = """
WITH days AS (SELECT DISTINCT date_id, full_date FROM dim_date),
prices AS (SELECT t.store_id, t.product_id, d.full_date, t.unit_price,
                  row_number() OVER (PARTITION BY t.store_id, t.product_id, d.full_date
                                     ORDER BY t.transaction_hour DESC NULLS LAST, t.unit_price DESC) AS place
           FROM fact_transactions t JOIN days d ON t.date_id = d.date_id WHERE t.unit_price > 0),
found AS (SELECT f.shrinkage_id, max_by(p.unit_price, p.full_date) AS price, max(p.full_date) AS priced_on
          FROM fact_shrinkage f JOIN days d ON f.date_id = d.date_id
          JOIN prices p ON p.store_id = f.store_id AND p.product_id = f.product_id
                       AND p.full_date <= d.full_date AND p.place = 1
          GROUP BY f.shrinkage_id)
SELECT f.shrinkage_id, f.store_id, f.product_id, x.priced_on, x.price, f.shrinkage_units * x.price
FROM fact_shrinkage f LEFT JOIN found x ON x.shrinkage_id = f.shrinkage_id
"""
