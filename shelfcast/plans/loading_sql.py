"""DuckDB reference queries for jobs in ``loading``."""

from shelfcast.plans.common_sql import build_query

FEED_INGEST = build_query("SELECT * EXCLUDE (sent_at) FROM feed")

WEEKLY_SALES_UPSERT = build_query("""
    WITH sales AS (
        SELECT *, 0 AS from_feed FROM panel
        UNION ALL
        SELECT weekofyear(sold_at)::INT, pdv, produto, quantity, 1
        FROM feed WHERE status = 'accepted' AND year(sold_at) = 2022
    )
    SELECT week, pdv, produto, sum(quantidade) AS quantidade, sum(from_feed)::BIGINT AS feed_lines,
           CASE WHEN max(from_feed) = 0 THEN 'unchanged'
                WHEN min(from_feed) = 1 THEN 'inserted' ELSE 'updated' END AS change
    FROM sales GROUP BY ALL
""")

FORECAST_TABLE_UPSERT = build_query("""
    WITH runs AS (
        SELECT origin, unnest(range(origin + 1, origin + 6))::INT AS week, pdv, produto,
               floor(greatest(avg(quantidade), 0))::BIGINT AS units
        FROM (SELECT *, unnest([46, 47]) AS origin FROM panel) p
        WHERE p.week BETWEEN origin - 7 AND origin GROUP BY origin, pdv, produto
    )
    SELECT week, pdv, produto, arg_max(units, origin) AS quantidade, max(origin) AS origin_week,
           CASE WHEN count(*) = 2 THEN arg_min(units, origin) END AS previous_quantidade
    FROM runs GROUP BY ALL
""")
