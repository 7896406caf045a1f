"""DuckDB SQL equivalent of the job in ``staged``."""

from shelfcast.plans.common_sql import build_query

STAGED_FORECAST_RUN = build_query("""
    SELECT 1 AS stage_no, 'load' AS stage,
           count(*) + (SELECT count(*) FROM stores) + (SELECT count(*) FROM products) AS rows_out,
           1 AS attempt
    FROM lines
    UNION ALL SELECT 2, 'preprocess', count(*), 1 FROM panel
    UNION ALL SELECT 3, 'features', count(*), 1 FROM panel
    UNION ALL SELECT 4, 'train', count(*), 2 FROM features WHERE drop_reason IS NULL AND week <= 40
    UNION ALL SELECT 5, 'forecast', count(*), 2 FROM baseline
    UNION ALL SELECT 6, 'save', count(*), 2 FROM baseline
""")
