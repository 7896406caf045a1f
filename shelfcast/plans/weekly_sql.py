"""DuckDB SQL equivalents of the jobs in ``weekly``."""

from shelfcast.plans.common_sql import build_query

WEEKLY_SALES = build_query("SELECT 2022 AS year, * FROM panel")

WEEKLY_SALES_ENRICHED = build_query("""
    SELECT panel.*, s.* EXCLUDE (pdv), p.* EXCLUDE (produto),
           s.pdv IS NOT NULL AS store_listed, p.produto IS NOT NULL AS product_listed
    FROM panel
    LEFT JOIN store_register s ON s.pdv = panel.pdv
    LEFT JOIN product_register p ON p.produto = panel.produto
""")

PANEL_SUMMARY = build_query("""
    SELECT (SELECT count(*) FROM lines) AS input_lines,
           (SELECT count(*) FROM history_lines) AS year_lines,
           count(*) AS panel_rows, count(DISTINCT pdv) AS store_count,
           count(DISTINCT produto) AS product_count, (SELECT count(*) FROM pairs) AS pair_count,
           min(week) AS first_week, max(week) AS last_week,
           coalesce(sum(quantidade), 0) AS total_quantity
    FROM panel
""")

STORE_STATS = build_query("SELECT * FROM store_stats")

PRODUCT_STATS = build_query("SELECT * FROM product_stats")

PAIR_STATS = build_query("""
    SELECT pdv, produto, avg(quantidade) AS pair_mean, count(*) AS weeks_observed,
           min(week) AS first_week, max(week) AS last_week
    FROM panel GROUP BY ALL
""")
