"""DuckDB SQL stating the results of the fault-injection jobs (see ``faults``)."""


def _draw(tag: str, key: str) -> str:
    """First 8 hex digits of MD5('42|tag|key') as an integer."""
    return f"CAST(('0x' || substr(md5('42|{tag}|' || CAST({key} AS VARCHAR)), 1, 8)) AS UBIGINT)"


INJECT_DEFECTS_SQL = f"""
SELECT CAST(CASE WHEN {_draw('d', 'transaction_id')} / 4294967296.0 < 0.01
                 THEN transaction_id - (1 + {_draw('k', 'transaction_id')} % 9)
                 ELSE transaction_id END AS BIGINT) AS transaction_id,
       date_id, store_id,
       CASE WHEN {_draw('o', 'transaction_id')} / 4294967296.0 < 0.02 THEN CAST(9999 AS BIGINT)
            ELSE product_id END AS product_id,
       quantity, unit_price, transaction_hour, is_promotion, load_timestamp
FROM fact_transactions
"""

INJECT_SPIKES_SQL = f"""
WITH a AS (
  SELECT *, CAST(CASE WHEN store_id = 1 AND date_id BETWEEN 20240526 AND 20240601
                      THEN round(CAST(shrinkage_value AS DECIMAL(12,2)) * 4.5, 2)
                      ELSE shrinkage_value END AS DECIMAL(12,2)) AS v1
  FROM fact_shrinkage)
SELECT shrinkage_id, date_id, store_id, product_id,
       CAST(CASE WHEN {_draw('s', 'shrinkage_id')} / 4294967296.0 < 0.05 THEN round(v1 * 5, 2) ELSE v1 END
            AS DECIMAL(12,2)) AS shrinkage_value,
       shrinkage_units, cause_code, detected_by
FROM a
"""
