"""DuckDB reference queries for jobs in ``planning``."""

from shelfcast.plans.common_sql import build_query

COLD_START_FORECAST = build_query("""
    WITH peers AS (SELECT * FROM series JOIN store_register USING (pdv)),
    newcomers AS (
        SELECT pdv, categoria_pdv,
               if(categoria_pdv IN (SELECT categoria_pdv FROM peers), 'category', 'all') AS basis
        FROM store_register ANTI JOIN series USING (pdv)
    )
    SELECT n.pdv, produto, basis, count(DISTINCT p.pdv) AS peer_stores,
           floor(greatest(avg(quantidade), 0))::BIGINT AS weekly_qty
    FROM newcomers n JOIN peers p ON basis = 'all' OR n.categoria_pdv = p.categoria_pdv
    GROUP BY n.pdv, produto, basis
    QUALIFY row_number() OVER (PARTITION BY n.pdv ORDER BY peer_stores DESC, produto) <= 10
""")

TOP_DOWN_FORECAST = build_query("""
    WITH totals AS (
        SELECT produto,
               floor(greatest(sum(quantidade) FILTER (week >= 45) / 8, 0))::BIGINT AS product_total
        FROM series GROUP BY ALL
    ),
    weights AS (
        SELECT pdv, produto, sum(quantidade) AS weight, (weight * 2 ** 60)::HUGEINT AS parts
        FROM series GROUP BY pdv, produto HAVING weight > 0
    ),
    quotas AS (
        SELECT *, product_total * parts // sum(parts) OVER (PARTITION BY produto) AS whole,
               product_total * parts % sum(parts) OVER (PARTITION BY produto) AS remainder
        FROM weights JOIN totals USING (produto)
    )
    SELECT pdv, produto, weight, product_total,
           (whole + (row_number() OVER (product ORDER BY remainder DESC, pdv)
                     <= product_total - sum(whole) OVER product)::INT)::BIGINT AS weekly_qty
    FROM quotas WINDOW product AS (PARTITION BY produto)
""")

REPLENISHMENT_SUGGESTIONS = build_query("""
    WITH demand AS (
        SELECT pdv, produto, sum(quantidade) * 5 / 8 AS demand_qty
        FROM series WHERE week >= 45 GROUP BY ALL HAVING demand_qty > 0
    ),
    stock AS (
        SELECT DISTINCT ON (pdv, produto)
               pdv::VARCHAR AS pdv, produto::VARCHAR AS produto, counted_at, on_hand
        FROM stock_counts WHERE counted_at < '2023-01-02' AND NOT isnan(on_hand)
        ORDER BY counted_at DESC, on_hand
    ),
    needs AS (
        SELECT pdv, produto, demand_qty, counted_at, greatest(on_hand, 0) AS on_hand,
               greatest(pack_size, 1) AS pack_size
        FROM demand LEFT JOIN stock USING (pdv, produto) LEFT JOIN product_register USING (produto)
    )
    SELECT *, (ceil(greatest(demand_qty - on_hand, 0) / pack_size) * pack_size)::BIGINT AS order_qty
    FROM needs
""")

REPLENISHMENT_BACKTEST = build_query("""
    WITH RECURSIVE outlook AS (
        SELECT pdv, produto, w.week, greatest(any_value(pack_size), 1) AS pack,
               coalesce(sum(quantidade) FILTER (s.week BETWEEN w.week - 8 AND w.week - 1), 0) * 5 / 8 AS target,
               greatest(sum(quantidade) FILTER (s.week = w.week), 0) AS demand
        FROM series s LEFT JOIN product_register USING (produto), year_weeks w
        WHERE w.week > 40 GROUP BY pdv, produto, w.week
    ),
    shelf AS (
        SELECT DISTINCT pdv, produto, 40 AS week, 0::DOUBLE AS demand, 0::DOUBLE AS ordered, 0::DOUBLE AS shelved
        FROM series
        UNION ALL
        SELECT pdv, produto, week, demand, packs * pack, stock + packs * pack
        FROM (SELECT o.*, greatest(s.shelved - s.demand, 0) AS stock, ceil(greatest(target - stock, 0) / pack) AS packs
              FROM shelf s JOIN outlook o ON (o.pdv, o.produto, o.week) = (s.pdv, s.produto, s.week + 1))
    )
    SELECT pdv, produto, sum(demand) AS demand_qty, sum(ordered)::BIGINT AS ordered_qty,
           sum(least(demand, shelved)) AS served_qty, count(*) FILTER (shelved < demand)::INT AS stockout_weeks,
           avg(greatest(shelved - demand, 0)) AS mean_stock, served_qty / nullif(demand_qty, 0) AS fill_rate
    FROM shelf WHERE week > 40 GROUP BY pdv, produto
""")
