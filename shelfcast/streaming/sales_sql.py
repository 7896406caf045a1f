"""DuckDB reference queries for the output of the streaming jobs in ``sales`` after all input is processed."""

from shelfcast.plans.common_sql import build_query

STREAM_WEEKLY_SALES = build_query("""
    SELECT year, week, pdv, produto, count(*) AS line_count,
           coalesce(sum(quantity), 0) AS quantidade
    FROM lines WHERE transaction_date IS NOT NULL GROUP BY ALL
""")

STREAM_CATEGORY_SALES = build_query("""
    WITH spread AS (
        SELECT *, date_trunc('week', transaction_date)::DATE - unnest([0, 7, 14, 21]) AS period_start
        FROM lines WHERE transaction_date IS NOT NULL
    )
    SELECT period_start, categoria_pdv, categoria, count(*) AS line_count,
           coalesce(sum(quantity), 0) AS quantity, round(coalesce(sum(revenue), 0), 2) AS revenue
    FROM spread LEFT JOIN store_register USING (pdv) LEFT JOIN product_register USING (produto)
    GROUP BY ALL
""")

STREAM_FEED_INGEST = build_query("""
    SELECT sent_at::DATE AS sent_day, status, count(*) AS line_count,
           sum(quantity) FILTER (status = 'accepted') AS quantity
    FROM feed GROUP BY sent_day, status
""")
