"""DuckDB reference queries for jobs in ``external``."""

from shelfcast.plans.common_sql import build_query

PROMOTION_FEATURES = build_query("""
    WITH days AS (
        SELECT *, DATE '2022-01-03' + 7 * (week - 1) + unnest(range(7))::INT AS day FROM series
    )
    SELECT week, days.pdv, days.produto, quantidade,
           count(DISTINCT day) FILTER (promotion_id IS NOT NULL)::INT AS promo_days,
           count(DISTINCT promotion_id)::INT AS promo_count,
           coalesce(max(discount_pct), 0) AS max_discount_pct
    FROM days
    LEFT JOIN promotions p
      ON p.pdv::VARCHAR = days.pdv AND p.produto::VARCHAR = days.produto
     AND day BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
    GROUP BY ALL
""")

HOLIDAY_WEATHER_FEATURES = build_query("""
    WITH calendar AS (
        SELECT week,
               (SELECT count(DISTINCT holiday_date) FROM holidays
                WHERE holiday_date BETWEEN monday AND monday + 6)::INT AS holiday_days,
               (SELECT min(holiday_date) - monday FROM holidays
                WHERE holiday_date >= monday)::INT AS days_to_holiday
        FROM (SELECT week, DATE '2022-01-03' + 7 * (week - 1) AS monday FROM year_weeks)
    ),
    daily AS (
        SELECT locality, reading_date, avg(temp_c) FILTER (NOT isnan(temp_c)) AS temp_c,
               avg(rain_mm) FILTER (NOT isnan(rain_mm)) AS rain_mm
        FROM weather_readings WHERE isoyear(reading_date) = 2022 GROUP BY ALL
    ),
    weekly AS (
        SELECT locality, weekofyear(reading_date)::INT AS week,
               avg(temp_c) AS temp_c, sum(rain_mm) AS rain_mm
        FROM daily GROUP BY ALL
    )
    SELECT pdv, week, holiday_days, days_to_holiday, temp_c, rain_mm,
           last_value(temp_c IGNORE NULLS) OVER (PARTITION BY pdv ORDER BY week) AS filled_temp_c
    FROM (SELECT pdv, locality, unnest(range(1, 53))::INT AS week FROM store_register)
    JOIN calendar USING (week) LEFT JOIN weekly USING (locality, week)
""")

PROMOTION_UPLIFT = build_query("""
    WITH flagged AS (
        SELECT *, EXISTS (
            SELECT 1 FROM promotions p
            WHERE p.pdv::VARCHAR = l.pdv AND p.produto::VARCHAR = l.produto
              AND transaction_date::DATE BETWEEN start_date AND coalesce(end_date, '9999-12-31')
        ) AS promoted
        FROM history_lines l WHERE quantity > 0
    ),
    compared AS (
        SELECT pdv, produto, count(*) FILTER (promoted) AS promo_lines,
               sum(quantity) FILTER (promoted) AS promo_units,
               avg(quantity) FILTER (NOT promoted) AS plain_mean
        FROM flagged GROUP BY ALL
    )
    SELECT produto, count(*) AS store_count, sum(promo_lines)::BIGINT AS promo_lines,
           sum(promo_units) AS promo_qty, sum(promo_lines * plain_mean) AS expected_qty,
           promo_qty / expected_qty AS uplift
    FROM compared WHERE promo_lines > 0 AND plain_mean IS NOT NULL GROUP BY produto
""")
