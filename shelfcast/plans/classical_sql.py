"""DuckDB reference queries for jobs in ``classical``."""

from shelfcast.plans.common_sql import build_query
from shelfcast.plans.training_data_sql import SIMPLE_TRAINING_SET

SMOOTHING_FORECAST = build_query("""
    WITH RECURSIVE numbered AS (
        SELECT *, row_number() OVER (pair ORDER BY week) AS step, count(*) OVER pair AS steps
        FROM series WINDOW pair AS (PARTITION BY pdv, produto)
    ),
    smoothed AS (
        SELECT pdv, produto, step, steps, unnest([0.125, 0.25, 0.5, 0.75])::DOUBLE AS alpha,
               0::DOUBLE AS squared_error, quantidade AS level
        FROM numbered WHERE step = 1
        UNION ALL
        SELECT n.pdv, n.produto, n.step, n.steps, alpha,
               squared_error + (quantidade - level) ** 2, level + alpha * (quantidade - level)
        FROM smoothed s
        JOIN numbered n ON n.pdv = s.pdv AND n.produto = s.produto AND n.step = s.step + 1
    )
    SELECT DISTINCT ON (pdv, produto) pdv, produto, alpha, squared_error, level
    FROM smoothed WHERE step = steps
    QUALIFY squared_error <= min(squared_error) OVER (PARTITION BY pdv, produto) * (1 + 1e-9)
    ORDER BY alpha
""")

INTERMITTENT_DEMAND_FORECAST = build_query("""
    WITH weighted AS (
        SELECT *, week - lag(week, 1, 0) OVER (pair ORDER BY week) AS wait,
               if(row_number() OVER (pair ORDER BY week) = 1, 1, 0.1)
                   * 0.9 ** (row_number() OVER (pair ORDER BY week DESC) - 1) AS weight
        FROM series WHERE quantidade > 0 WINDOW pair AS (PARTITION BY pdv, produto)
    )
    SELECT pdv, produto, count(*)::INT AS selling_weeks, sum(weight * quantidade) AS smoothed_size,
           sum(weight * wait) AS smoothed_interval, smoothed_size / smoothed_interval AS weekly_rate
    FROM weighted GROUP BY pdv, produto
""")

STORE_TREND_FORECAST = build_query("""
    WITH RECURSIVE weekly AS (
        SELECT pdv, week, sum(quantidade) AS y FROM panel WHERE pdv IS NOT NULL GROUP BY ALL
    ),
    smoothed AS (
        SELECT pdv, min(week) AS reached, arg_min(y, week) AS level, 0::DOUBLE AS trend
        FROM weekly GROUP BY pdv
        UNION ALL
        SELECT s.pdv, reached + 1, 0.3 * coalesce(y, 0) + 0.7 * (level + 0.9 * trend) AS updated,
               0.1 * (updated - level) + 0.81 * trend
        FROM smoothed s LEFT JOIN weekly w ON w.pdv = s.pdv AND w.week = reached + 1
        WHERE reached < 52
    )
    SELECT pdv, week, level, trend,
           greatest(level + trend * 9 * (1 - 0.9 ** week), 0) AS forecast_qty
    FROM (SELECT *, unnest(range(1, 6))::INT AS week FROM smoothed WHERE reached = 52)
""")

FEATURE_CORRELATIONS = f"""
    WITH train AS MATERIALIZED (
        SELECT row_number() OVER () AS id, COLUMNS(* EXCLUDE (pdv, produto, split))::DOUBLE
        FROM ({SIMPLE_TRAINING_SET}) WHERE split = 'train'
    ),
    cells AS (UNPIVOT train ON COLUMNS(* EXCLUDE (id)) INTO NAME name VALUE value)
    SELECT a.name AS variable_a, b.name AS variable_b, count(*) AS row_count,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM cells a JOIN cells b ON a.id = b.id AND a.name < b.name GROUP BY ALL
"""
