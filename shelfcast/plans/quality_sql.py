"""DuckDB SQL equivalents of the jobs in ``quality``."""

from shelfcast.plans.common_sql import build_query

TRANSACTION_CHECKS = build_query("""
    WITH counts AS (
        SELECT count(*) AS all_lines,
               count(*) FILTER (pdv IS NULL) AS null_store,
               count(*) FILTER (produto IS NULL) AS null_product,
               count(pdv) FILTER (pdv NOT IN (SELECT pdv FROM store_register)) AS unlisted_store,
               count(produto) FILTER (produto NOT IN (SELECT produto FROM product_register))
                   AS unlisted_product,
               count(*) FILTER (transaction_date IS NULL) AS null_date,
               count(*) FILTER (year <> 2022) AS outside_year,
               count(*) FILTER (reference_date::DATE < transaction_date::DATE)
                   AS booked_before_sale,
               count(*) FILTER (quantity IS NULL) AS missing_quantity,
               count(*) FILTER (revenue IS NULL) AS missing_revenue,
               count(*) FILTER (quantity < 0) AS negative_quantity,
               count(*) FILTER (quantity <> floor(quantity)) AS fractional_quantity
        FROM lines
    )
    SELECT check_name, failed_lines, failed_lines / nullif(all_lines, 0) AS failed_share
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (all_lines)) INTO NAME check_name VALUE failed_lines)
""")

REPEATED_TRANSACTIONS = build_query("""
    SELECT pdv, produto, transaction_date, reference_date, quantity, revenue, count(*) AS copies,
           coalesce(quantity, 0) * (count(*) - 1) AS surplus_quantity
    FROM lines GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(*) > 1
""")

UNMATCHED_KEYS = build_query("""
    SELECT 'store' AS entity, pdv AS id, 'unlisted' AS issue, count(*) AS line_count,
           coalesce(sum(quantity), 0) AS quantity
    FROM history_lines ANTI JOIN store_register USING (pdv) WHERE pdv IS NOT NULL GROUP BY pdv
    UNION ALL
    SELECT 'product', produto, 'unlisted', count(*), coalesce(sum(quantity), 0)
    FROM history_lines ANTI JOIN product_register USING (produto)
    WHERE produto IS NOT NULL GROUP BY produto
    UNION ALL
    SELECT 'store', pdv, 'never_sold', 0, 0 FROM store_register ANTI JOIN history_lines USING (pdv)
    UNION ALL
    SELECT 'product', produto, 'never_sold', 0, 0
    FROM product_register ANTI JOIN history_lines USING (produto)
""")

LATE_BOOKING_EFFECT = build_query("""
    SELECT week, count(*) AS line_count, count(*) FILTER (delay > 7) AS late_lines,
           count(*) FILTER (reference_date IS NULL) AS unbooked_lines,
           coalesce(sum(quantity) FILTER (delay > 7), 0) AS late_quantity,
           count(DISTINCT [pdv, produto]) FILTER (delay > 7) AS revised_pairs,
           max(delay)::INT AS max_delay_days
    FROM (SELECT *, reference_date::DATE - transaction_date::DATE AS delay FROM history_lines)
    GROUP BY week
""")

DEMAND_DRIFT = build_query("""
    WITH binned AS (
        SELECT categoria, week,
               CASE WHEN quantidade <= 0 THEN 0
                    ELSE least(greatest(ceil(log2(quantidade)), 0) + 1, 8) END AS own_bin,
               unnest(range(9)) AS bin
        FROM panel LEFT JOIN product_register USING (produto)
    ),
    shares AS (
        SELECT categoria, count(*) FILTER (week <= 40) AS train_rows,
               count(*) FILTER (week > 40) AS recent_rows,
               (count(*) FILTER (week <= 40 AND own_bin = bin) + 0.5) / (train_rows + 4.5) AS was,
               (count(*) FILTER (week > 40 AND own_bin = bin) + 0.5) / (recent_rows + 4.5) AS now
        FROM binned GROUP BY categoria, bin
    )
    SELECT categoria, train_rows, recent_rows,
           sum((now - was) * ln(now / was)) FILTER (train_rows > 0 AND recent_rows > 0)
               AS stability_index
    FROM shares GROUP BY categoria, train_rows, recent_rows
""")
