"""DuckDB reference query for the output of the forecast monitor in ``monitoring`` after all input is processed."""

from shelfcast.plans.common_sql import build_query

STREAM_FORECAST_MONITOR = build_query("""
    SELECT week, a.pdv,
           (SELECT coalesce(sum(units), 0)::BIGINT FROM pairs
            WHERE pdv = a.pdv AND produto IS NOT NULL) AS forecast_qty,
           sum(quantidade) AS actual_qty,
           count(*) FILTER (quantidade > coalesce(units, 0)) AS pairs_over,
           sum(greatest(quantidade - coalesce(units, 0), 0)) AS excess_qty
    FROM actuals a LEFT JOIN pairs USING (pdv, produto) GROUP BY week, a.pdv
""")
