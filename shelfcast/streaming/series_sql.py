"""DuckDB reference queries for the output of the ``series`` streams once all input is processed."""

from shelfcast.plans.common_sql import build_query

_WEEKS = """
    SELECT pdv, produto, date_trunc('week', transaction_date)::DATE AS week_start,
           coalesce(sum(quantity), 0) AS quantidade
    FROM lines WHERE pdv IS NOT NULL AND produto IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
"""

STREAM_PAIR_HISTORY = build_query(f"""
    SELECT pdv, produto, last_week_start,
           sums[1] AS lag_1, sums[2] AS lag_2, sums[3] AS lag_3, sums[4] AS lag_4,
           list_avg(sums[:2]) AS ma_2, list_avg(sums[:4]) AS ma_4, list_avg(sums[:8]) AS ma_8
    FROM (SELECT pdv, produto, max(week_start) AS last_week_start,
                 list(quantidade ORDER BY week_start DESC) AS sums
          FROM ({_WEEKS}) GROUP BY ALL)
""")

STREAM_DEMAND_SPIKES = build_query(f"""
    SELECT *, avg(quantidade) OVER before AS usual_qty
    FROM ({_WEEKS})
    WINDOW before AS (
        PARTITION BY pdv, produto ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER before = 4 AND usual_qty > 0 AND quantidade > 3 * usual_qty
""")
