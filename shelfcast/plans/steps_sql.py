"""DuckDB SQL equivalents of the jobs in ``steps``."""

from shelfcast.plans.common_sql import (
    CODE_COLUMNS,
    MEAN_AS_HISTORY,
    PANEL_COLUMNS,
    STATISTIC_COLUMNS,
    build_query,
)
from shelfcast.plans.planning_sql import COLD_START_FORECAST
from shelfcast.plans.profiling_sql import PROFILE_TABLES
from shelfcast.plans.training_data_sql import (
    FORECAST_GRID_FEATURES,
    SIMPLE_TRAINING_SET,
)

_QUICK_FEATURES = (
    f"week_sin, week_cos, COLUMNS('_(mean|std)_'), {CODE_COLUMNS}, pdv_prod_interaction"
)

LOADED_LINES = """
    SELECT * REPLACE (if(isnan(quantity), NULL, quantity) AS quantity,
                      if(isnan(revenue), NULL, revenue) AS revenue)
    FROM store_transactions
"""

LINES_WITH_TEXT_IDS = build_query(
    "SELECT pdv, produto, transaction_date, quantity FROM lines"
)

PARSED_DATES = "SELECT transaction_date, reference_date FROM store_transactions"

SALE_CALENDAR = build_query("SELECT transaction_date, year, week FROM lines")

HISTORY_YEAR_LINES = build_query(
    "SELECT * EXCLUDE (reference_date, revenue) FROM history_lines"
)

PANEL_WEEK_RANGE = build_query("""
    SELECT count(*) AS panel_rows, min(week) AS first_week, max(week) AS last_week FROM panel
""")

PANEL_WITH_STORES = build_query("""
    SELECT *, s.pdv IS NOT NULL AS store_listed FROM panel LEFT JOIN store_register s USING (pdv)
""")

PANEL_WITH_PRODUCTS = build_query("""
    SELECT *, p.produto IS NOT NULL AS product_listed
    FROM panel LEFT JOIN product_register p USING (produto)
""")

PANEL_WITH_SEASON = build_query(
    f"SELECT {PANEL_COLUMNS}, week_sin, week_cos FROM features"
)

PANEL_WITH_LAGS = build_query(f"SELECT {PANEL_COLUMNS}, COLUMNS('_lag_') FROM lagged")

PANEL_WITH_AVERAGES = build_query(
    f"SELECT {PANEL_COLUMNS}, COLUMNS('_ma_') FROM lagged"
)

PANEL_WITH_STATISTICS = build_query(
    f"SELECT {PANEL_COLUMNS}, {STATISTIC_COLUMNS} FROM features"
)

PANEL_WITH_INTERACTION = build_query(f"""
    SELECT {PANEL_COLUMNS}, pdv_mean_qty, prod_mean_qty, pdv_prod_interaction FROM features
""")

PANEL_SPLIT_IN_TIME = build_query(f"SELECT {PANEL_COLUMNS}, split FROM features")

COMPLETE_PANEL_ROWS = build_query(
    f"SELECT {PANEL_COLUMNS} FROM features WHERE drop_reason IS NULL"
)

PRESET_TRAINING_SET = f"""
    SELECT week, pdv, produto, split, quantidade, {_QUICK_FEATURES} FROM ({SIMPLE_TRAINING_SET})
"""

KNOWN_PAIRS = build_query("SELECT pdv, produto FROM pairs")

PAIR_MEANS = build_query("SELECT pdv, produto, pair_mean FROM pairs")

HORIZON_GRID = build_query("SELECT 2023 AS year, week, pdv, produto FROM baseline")

HORIZON_HISTORY = build_query(f"""
    SELECT 2023 AS year, unnest(range(1, 6))::INT AS week, pdv, produto, {MEAN_AS_HISTORY}
    FROM pairs
""")

HORIZON_INPUTS = f"""
    SELECT year, week, pdv, produto, {_QUICK_FEATURES} FROM ({FORECAST_GRID_FEATURES})
"""

ORDERABLE_MEANS = build_query(
    "SELECT pdv, produto, pair_mean, units AS quantidade FROM pairs"
)

BASELINE_FORECAST = build_query("SELECT * FROM baseline")

BASELINE_WITH_NEW_STORES = build_query(f"""
    SELECT * FROM baseline
    UNION ALL
    SELECT unnest(range(1, 6))::INT, pdv, produto, weekly_qty FROM ({COLD_START_FORECAST})
""")

BASELINE_IN_DELIVERY_ORDER = f"{BASELINE_FORECAST} ORDER BY ALL NULLS LAST"

BASELINE_PREVIEW = f"{BASELINE_IN_DELIVERY_ORDER} LIMIT 10"

DELIVERED_BASELINE = BASELINE_FORECAST

WEEKLY_MAE = build_query("""
    SELECT week, avg(abs(pair_mean - quantidade)) AS mae
    FROM actuals JOIN pairs USING (pdv, produto) GROUP BY week
""")

WEEKLY_RMSE = build_query("""
    SELECT week, sqrt(avg((pair_mean - quantidade) ** 2)) AS rmse
    FROM actuals JOIN pairs USING (pdv, produto) GROUP BY week
""")

INPUT_SHAPES = (
    f"SELECT DISTINCT table_name, row_count, column_count FROM ({PROFILE_TABLES})"
)

INPUT_SCHEMAS = f"SELECT table_name, column_name, position, stored_type, row_count FROM ({PROFILE_TABLES})"

INPUT_NULLS = f"SELECT table_name, column_name, null_count FROM ({PROFILE_TABLES})"

INPUT_STATISTICS = f"""
    SELECT table_name, column_name, row_count - null_count AS value_count,
           mean, std, min_value, q1, median, q3, max_value
    FROM ({PROFILE_TABLES}) WHERE data_kind <> 'text'
"""
