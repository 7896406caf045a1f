"""DuckDB SQL equivalents of the jobs in ``training_data``."""

from shelfcast.plans.common_sql import (
    CODE_COLUMNS,
    HISTORY_COLUMNS,
    MEAN_AS_HISTORY,
    STATISTIC_COLUMNS,
    build_query,
)

CATEGORY_CODES = build_query("SELECT * FROM codes")

HISTORY_FEATURES = build_query("SELECT * FROM lagged")

SIMPLE_TRAINING_SET = build_query(f"""
    SELECT week, pdv, produto, split, quantidade, week_sin, week_cos,
           {STATISTIC_COLUMNS}, {CODE_COLUMNS}, pdv_prod_interaction
    FROM features WHERE drop_reason IS NULL
""")

ADVANCED_TRAINING_SET = build_query(f"""
    SELECT week, pdv, produto, split, quantidade, week_sin, week_cos,
           {HISTORY_COLUMNS}, COLUMNS('_qty$'), {CODE_COLUMNS}
    FROM features WHERE drop_reason IS NULL AND quantidade_lag_4 IS NOT NULL
""")

FORECAST_GRID_FEATURES = build_query(f"""
    SELECT 2023 AS year, week, pdv, produto,
           sin(2 * pi() * week / 52) AS week_sin, cos(2 * pi() * week / 52) AS week_cos,
           {MEAN_AS_HISTORY}, coalesce({STATISTIC_COLUMNS}, 0), {CODE_COLUMNS}, pdv_prod_interaction
    FROM (SELECT *, unnest(range(1, 6))::INT AS week FROM pair_features)
""")

TRAINING_SPLIT_SIZES = build_query("""
    WITH judged AS (
        SELECT preset, quantidade,
               coalesce(drop_reason,
                        if(preset = 'advanced' AND quantidade_lag_4 IS NULL, 'short_history', split)
               ) AS outcome
        FROM (SELECT *, unnest(['quick', 'simple', 'advanced']) AS preset FROM features)
    ),
    wanted AS (
        SELECT preset, unnest(['unknown_store', 'unknown_product', 'null_attribute', 'single_row',
                               'short_history', 'train', 'validation']) AS outcome
        FROM (SELECT unnest(['quick', 'simple', 'advanced']) AS preset)
    )
    SELECT preset, outcome, count(quantidade) AS panel_rows,
           coalesce(sum(quantidade), 0) AS quantidade
    FROM wanted LEFT JOIN judged USING (preset, outcome) GROUP BY ALL
""")

ZERO_FILLED_SERIES = build_query("""
    WITH spans AS (
        SELECT unnest(range(min(week), 53))::INT AS week, pdv, produto
        FROM series GROUP BY pdv, produto
    ),
    filled AS (
        SELECT week, pdv, produto, quantidade IS NOT NULL AS observed,
               coalesce(quantidade, 0) AS quantidade
        FROM spans LEFT JOIN series USING (week, pdv, produto)
    )
    SELECT *, lag(quantidade, 1) OVER pair AS lag_1, lag(quantidade, 4) OVER pair AS lag_4,
           avg(quantidade) OVER (pair ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS prior_mean_4,
           week - max(week) FILTER (quantidade > 0)
               OVER (pair ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS weeks_since_sale
    FROM filled WINDOW pair AS (PARTITION BY pdv, produto ORDER BY week)
""")

POINT_IN_TIME_FEATURES = build_query("""
    SELECT *,
           count(*) OVER store AS pdv_count, avg(quantidade) OVER store AS pdv_mean_qty,
           stddev_samp(quantidade) OVER store AS pdv_std_qty,
           count(*) OVER product AS prod_count, avg(quantidade) OVER product AS prod_mean_qty,
           stddev_samp(quantidade) OVER product AS prod_std_qty,
           avg(quantidade) OVER (pair ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING) AS pair_mean,
           avg(quantidade) OVER (pair ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS pair_ma_4
    FROM panel
    WINDOW
        store AS (PARTITION BY pdv ORDER BY week RANGE BETWEEN 52 PRECEDING AND 1 PRECEDING),
        product AS (PARTITION BY produto ORDER BY week RANGE BETWEEN 52 PRECEDING AND 1 PRECEDING),
        pair AS (PARTITION BY pdv, produto ORDER BY week)
""")

OUTLIER_CAPPING = build_query("""
    WITH quartiles AS (
        SELECT *, quantile_cont(quantidade, 0.25) OVER (PARTITION BY produto) AS q1,
               quantile_cont(quantidade, 0.75) OVER (PARTITION BY produto) AS q3
        FROM panel
    )
    SELECT * EXCLUDE (q1, q3),
           q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
           quantidade NOT BETWEEN lower_bound AND upper_bound AS is_outlier,
           least(greatest(quantidade, lower_bound), upper_bound) AS capped_qty
    FROM quartiles
""")
