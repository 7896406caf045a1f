"""DuckDB reference queries for the jobs in ``baselines``."""

from shelfcast.plans.common_sql import build_query

BASELINE_FORECAST_EXPORT = build_query("""
    SELECT row_number() OVER (ORDER BY week, pdv NULLS LAST, produto NULLS LAST) AS line_no, *
    FROM baseline
""")

FORECAST_SUMMARY = build_query("""
    SELECT count(*) AS forecast_rows, coalesce(sum(quantidade), 0)::BIGINT AS total_quantity,
           avg(quantidade) AS mean_quantity, median(quantidade::DOUBLE) AS median_quantity
    FROM baseline
""")

BASELINE_HOLDOUT_ERRORS = build_query("""
    WITH predicted AS (
        SELECT week, quantidade,
               avg(quantidade) FILTER (week <= 40) OVER () AS overall,
               [overall,
                avg(quantidade) FILTER (week <= 40) OVER (PARTITION BY produto),
                avg(quantidade) FILTER (week <= 40) OVER (PARTITION BY pdv, produto),
                arg_max(quantidade, week) FILTER (week <= 40) OVER (PARTITION BY pdv, produto)
               ] AS own
        FROM panel
    ),
    errors AS (
        SELECT quantidade, generate_subscripts(own, 1) AS slot,
               ifnull(unnest(own), overall) - quantidade AS error
        FROM predicted WHERE week > 40
    )
    SELECT baseline, count(quantidade) AS scored_rows, avg(abs(error)) AS mae,
           sqrt(avg(error * error)) AS rmse, avg(error) AS bias,
           sum(abs(error)) / nullif(sum(abs(quantidade)), 0) AS wmape
    FROM (VALUES (1, 'global_mean'), (2, 'product_mean'), (3, 'pair_mean'), (4, 'last_value'))
         AS wanted(slot, baseline)
    LEFT JOIN errors USING (slot) GROUP BY baseline
""")

BASELINE_ROLLING_BACKTEST = build_query("""
    WITH steps AS (
        SELECT origin_week, unnest(range(1, 6))::INT AS horizon
        FROM (SELECT unnest([27, 32, 37, 42, 47]) AS origin_week)
    ),
    forecasts AS (
        SELECT origin_week, horizon, origin_week + horizon AS week, pdv, produto,
               floor(greatest(avg(quantidade), 0)) AS predicted
        FROM steps JOIN series ON series.week <= origin_week
        GROUP BY origin_week, horizon, pdv, produto
    ),
    cells AS (
        SELECT origin_week, horizon, predicted, coalesce(quantidade, 0) AS sold
        FROM forecasts LEFT JOIN series USING (week, pdv, produto)
    )
    SELECT origin_week, horizon, count(predicted) AS pair_count,
           coalesce(sum(predicted), 0)::BIGINT AS forecast_qty,
           coalesce(sum(sold), 0) AS actual_qty, avg(abs(predicted - sold)) AS mae,
           sqrt(avg((predicted - sold) ** 2)) AS rmse,
           sum(abs(predicted - sold)) / nullif(sum(abs(sold)), 0) AS wmape
    FROM steps LEFT JOIN cells USING (origin_week, horizon) GROUP BY ALL
""")

JANUARY_FORECAST_ACCURACY = build_query("""
    WITH cells AS (
        SELECT week, produto, f.quantidade AS predicted, a.quantidade AS sold,
               abs(coalesce(f.quantidade, 0) - coalesce(a.quantidade, 0)) AS miss
        FROM (SELECT * FROM baseline WHERE pdv IS NOT NULL AND produto IS NOT NULL) f
        FULL JOIN actuals a USING (week, pdv, produto)
    )
    SELECT week, categoria, count(*) AS cells, count(*) - count(predicted) AS unforecast_cells,
           count(*) - count(sold) AS unsold_cells,
           coalesce(sum(predicted), 0)::BIGINT AS forecast_qty,
           coalesce(sum(sold), 0) AS actual_qty, avg(miss) AS mae,
           sum(miss) / nullif(sum(abs(sold)), 0) AS wmape
    FROM cells LEFT JOIN product_register USING (produto) GROUP BY ALL
""")
