"""DuckDB reference queries for the jobs in ``analysis``."""

from shelfcast.plans.common_sql import build_query

CATEGORY_SALES_ROLLUP = build_query("""
    SELECT (3 - bit_count(grouping(premise, categoria_pdv, categoria)))::INT AS level,
           premise, categoria_pdv, categoria, count(*) AS line_count,
           count(DISTINCT pdv) AS store_count, coalesce(sum(quantity), 0) AS quantity,
           round(coalesce(sum(revenue), 0), 2) AS revenue,
           coalesce(sum(quantity), 0) / (SELECT nullif(sum(quantity), 0) FROM history_lines)
               AS quantity_share
    FROM history_lines
    LEFT JOIN store_register USING (pdv) LEFT JOIN product_register USING (produto)
    GROUP BY ROLLUP (premise, categoria_pdv, categoria)
""")

STORE_CATEGORY_DISTRIBUTION = build_query("""
    SELECT categoria_pdv, count(DISTINCT pdv) AS store_count, count(*) AS panel_rows,
           avg(quantidade) AS mean_qty, min(quantidade) AS min_qty,
           quantile_cont(quantidade, 0.25) AS p25, quantile_cont(quantidade, 0.5) AS p50,
           quantile_cont(quantidade, 0.75) AS p75, quantile_cont(quantidade, 0.99) AS p99,
           max(quantidade) AS max_qty
    FROM panel LEFT JOIN store_register USING (pdv) GROUP BY ALL
""")

SEASONAL_INDEX = build_query("""
    WITH sold AS (
        SELECT categoria, week, sum(quantidade) AS units
        FROM panel LEFT JOIN product_register USING (produto) GROUP BY ALL
    ),
    filled AS (
        SELECT categoria, week, sum(units) AS quantidade
        FROM (FROM sold UNION ALL SELECT DISTINCT categoria, unnest(range(1, 53))::INT, 0 FROM sold)
        GROUP BY ALL
    )
    SELECT *,
           CASE WHEN avg(quantidade) OVER category > 0
                THEN quantidade / avg(quantidade) OVER category END AS seasonal_index,
           row_number() OVER (category ORDER BY quantidade DESC, week) = 1 AS is_peak
    FROM filled WINDOW category AS (PARTITION BY categoria)
""")

PRODUCT_TRENDS = build_query("""
    WITH filled AS (
        SELECT produto, week, sum(quantidade) AS y, bool_or(active) AS active
        FROM (SELECT produto, week, quantidade, true AS active FROM panel
              UNION ALL SELECT produto, unnest(range(1, 53)), 0, false FROM product_stats)
        WHERE produto IS NOT NULL GROUP BY ALL
    )
    SELECT produto, count_if(active)::INT AS active_weeks, avg(y) AS mean_qty,
           regr_slope(y, week) AS slope, regr_intercept(y, week) AS intercept,
           CASE WHEN min(y) < max(y) THEN regr_r2(y, week) END AS r_squared
    FROM filled GROUP BY ALL
""")

DEMAND_PATTERNS = build_query("""
    SELECT pdv, produto, count(*)::INT AS selling_weeks,
           (53 - min(week)) / count(*) AS mean_interval,
           var_pop(quantidade) / avg(quantidade) ** 2 AS squared_variation,
           CASE WHEN selling_weeks = 1 THEN 'single'
                WHEN round(mean_interval, 9) >= 1.32
                THEN if(round(squared_variation, 9) >= 0.49, 'lumpy', 'intermittent')
                ELSE if(round(squared_variation, 9) >= 0.49, 'erratic', 'smooth') END AS pattern
    FROM series WHERE quantidade > 0 GROUP BY pdv, produto
""")

PAIR_ABC_CLASSES = build_query("""
    WITH earning AS (
        SELECT pdv, produto, round(sum(revenue), 2)::DECIMAL(30, 2) AS amount
        FROM history_lines WHERE pdv IS NOT NULL AND produto IS NOT NULL
        GROUP BY ALL HAVING amount > 0
    ),
    ranked AS (
        SELECT *, row_number() OVER best AS revenue_rank, sum(amount) OVER best AS running,
               sum(amount) OVER () AS whole
        FROM earning WINDOW best AS (ORDER BY amount DESC, pdv, produto)
    )
    SELECT pdv, produto, amount::DOUBLE AS revenue, revenue_rank,
           running::DOUBLE / whole::DOUBLE AS cumulative_share,
           CASE WHEN (running - amount) * 100 < whole * 80 THEN 'A'
                WHEN (running - amount) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked
""")

TOP_PRODUCTS_PER_STORE = build_query("""
    WITH totals AS (
        SELECT pdv, produto, sum(quantidade) AS total_qty,
               count_if(quantidade > 0)::INT AS selling_weeks
        FROM series GROUP BY ALL HAVING total_qty > 0
    )
    SELECT pdv, row_number() OVER (store ORDER BY total_qty DESC, produto)::INT AS sales_rank,
           produto, categoria, total_qty, selling_weeks,
           total_qty / sum(total_qty) OVER store AS store_share
    FROM totals LEFT JOIN product_register USING (produto)
    WINDOW store AS (PARTITION BY pdv) QUALIFY sales_rank <= 10
""")

SALES_GAPS = build_query("""
    SELECT pdv, produto, week + 1 AS first_week, lead(week, 1, 53) OVER pair - 1 AS last_week,
           last_week - week AS gap_weeks, quantidade AS qty_before,
           count(*) OVER pair::INT AS selling_weeks_before, last_week = 52 AS ongoing
    FROM series WHERE quantidade > 0
    WINDOW pair AS (PARTITION BY pdv, produto ORDER BY week) QUALIFY gap_weeks >= 4
""")

PRICE_ELASTICITY = build_query("""
    WITH points AS (
        SELECT pdv, produto, ln(sum(quantity)) AS y, ln(sum(revenue) / sum(quantity)) AS x
        FROM history_lines WHERE pdv IS NOT NULL AND produto IS NOT NULL AND quantity > 0 AND revenue > 0
        GROUP BY pdv, produto, week
    ),
    centred AS (
        SELECT pdv, produto, x - avg(x) OVER pair AS dx, y - avg(y) OVER pair AS dy
        FROM points WINDOW pair AS (PARTITION BY pdv, produto)
    ),
    slopes AS (
        SELECT produto, count(DISTINCT pdv) AS store_count, count(*) AS point_count,
               CASE WHEN sum(dx * dx) >= 0.001 THEN sum(dx * dy) / sum(dx * dx) END AS slope
        FROM centred GROUP BY produto
    ),
    errors AS (
        SELECT produto, store_count, point_count, slope,
               sqrt(sum((dy - slope * dx) ** 2) / nullif(point_count - store_count - 1, 0) / sum(dx * dx)) AS error
        FROM centred JOIN slopes USING (produto) GROUP BY produto, store_count, point_count, slope
    )
    SELECT produto, store_count, point_count, if(abs(slope) < 1e-5, 0, slope) AS elasticity,
           if(error < 1e-5, 0, error) AS std_error
    FROM errors
""")
