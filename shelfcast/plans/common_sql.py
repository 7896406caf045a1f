"""Building blocks of the DuckDB statements that the tests compare the jobs with.

The statements read the input tables by name and hold for the default season. They are written as
plainly as possible, with no thought for scale, so that they check the jobs independently.
"""

_SHARED_CTES = r"""
lines AS (
    SELECT internal_store_id::VARCHAR AS pdv, internal_product_id::VARCHAR AS produto,
           transaction_date, reference_date,
           CASE WHEN NOT isnan(quantity) THEN quantity END AS quantity,
           CASE WHEN NOT isnan(revenue) THEN revenue END AS revenue,
           year(transaction_date)::INT AS year, weekofyear(transaction_date)::INT AS week
    FROM store_transactions
),
history_lines AS (SELECT * FROM lines WHERE year = 2022),
store_register AS (SELECT * REPLACE (pdv::VARCHAR AS pdv) FROM stores),
product_register AS (SELECT * REPLACE (produto::VARCHAR AS produto) FROM products),
year_weeks AS (SELECT range::INT AS week FROM range(1, 53)),
panel AS (
    SELECT week, pdv, produto, coalesce(sum(quantity), 0) AS quantidade
    FROM history_lines GROUP BY ALL
),
series AS (SELECT * FROM panel WHERE pdv IS NOT NULL AND produto IS NOT NULL),
actuals AS (
    SELECT week, pdv, produto, coalesce(sum(quantity), 0) AS quantidade
    FROM lines
    WHERE transaction_date::DATE BETWEEN '2023-01-02' AND '2023-02-05'
      AND pdv IS NOT NULL AND produto IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT pdv, produto, avg(quantidade) AS pair_mean,
           floor(greatest(avg(quantidade), 0))::BIGINT AS units
    FROM panel GROUP BY ALL
),
baseline AS (SELECT unnest(range(1, 6))::INT AS week, pdv, produto, units AS quantidade FROM pairs),
store_stats AS (
    SELECT pdv, avg(quantidade) AS pdv_mean_qty, stddev_samp(quantidade) AS pdv_std_qty,
           min(quantidade) AS pdv_min_qty, max(quantidade) AS pdv_max_qty, count(*) AS pdv_count
    FROM panel GROUP BY ALL
),
product_stats AS (
    SELECT produto, avg(quantidade) AS prod_mean_qty, stddev_samp(quantidade) AS prod_std_qty,
           min(quantidade) AS prod_min_qty, max(quantidade) AS prod_max_qty, count(*) AS prod_count
    FROM panel GROUP BY ALL
),
attribute_values AS (
    SELECT DISTINCT unnest(['premise', 'categoria_pdv', 'categoria']) AS attribute,
           unnest([premise, categoria_pdv, categoria]) AS value
    FROM panel LEFT JOIN store_register USING (pdv) LEFT JOIN product_register USING (produto)
),
codes AS (
    SELECT attribute, value,
           CASE WHEN value IS NULL THEN -1
                ELSE row_number() OVER (PARTITION BY attribute ORDER BY value NULLS LAST) - 1
           END::INT AS code
    FROM attribute_values
),
pair_features AS (
    SELECT pairs.*, s.* EXCLUDE (pdv), p.* EXCLUDE (produto),
           coalesce(c1.code, -1) AS premise_encoded,
           coalesce(c2.code, -1) AS categoria_pdv_encoded,
           coalesce(c3.code, -1) AS categoria_encoded,
           pdv_mean_qty * prod_mean_qty AS pdv_prod_interaction,
           CASE WHEN sr.pdv IS NULL THEN 'unknown_store'
                WHEN pr.produto IS NULL THEN 'unknown_product'
                WHEN premise IS NULL OR categoria_pdv IS NULL OR locality IS NULL
                  OR categoria IS NULL OR description IS NULL OR brand IS NULL OR pack_size IS NULL
                THEN 'null_attribute'
                WHEN pdv_count = 1 OR prod_count = 1 THEN 'single_row'
           END AS drop_reason
    FROM pairs
    JOIN store_stats s ON s.pdv IS NOT DISTINCT FROM pairs.pdv
    JOIN product_stats p ON p.produto IS NOT DISTINCT FROM pairs.produto
    LEFT JOIN store_register sr ON sr.pdv = pairs.pdv
    LEFT JOIN product_register pr ON pr.produto = pairs.produto
    LEFT JOIN codes c1 ON c1.attribute = 'premise' AND c1.value = premise
    LEFT JOIN codes c2 ON c2.attribute = 'categoria_pdv' AND c2.value = categoria_pdv
    LEFT JOIN codes c3 ON c3.attribute = 'categoria' AND c3.value = categoria
),
lagged AS (
    SELECT *,
           lag(quantidade, 1) OVER pair AS quantidade_lag_1,
           lag(quantidade, 2) OVER pair AS quantidade_lag_2,
           lag(quantidade, 3) OVER pair AS quantidade_lag_3,
           lag(quantidade, 4) OVER pair AS quantidade_lag_4,
           avg(quantidade) OVER (pair ROWS 1 PRECEDING) AS quantidade_ma_2,
           avg(quantidade) OVER (pair ROWS 3 PRECEDING) AS quantidade_ma_4,
           avg(quantidade) OVER (pair ROWS 7 PRECEDING) AS quantidade_ma_8
    FROM panel WINDOW pair AS (PARTITION BY pdv, produto ORDER BY week)
),
features AS (
    SELECT l.*, f.* EXCLUDE (pdv, produto),
           CASE WHEN week <= 40 THEN 'train' ELSE 'validation' END AS split,
           sin(2 * pi() * week / 52) AS week_sin, cos(2 * pi() * week / 52) AS week_cos
    FROM lagged l
    JOIN pair_features f
      ON f.pdv IS NOT DISTINCT FROM l.pdv AND f.produto IS NOT DISTINCT FROM l.produto
),
trimmed_feed AS (
    SELECT DISTINCT line_id, sent_at,
           trim(internal_store_id, ' ') AS store, trim(internal_product_id, ' ') AS product,
           trim(transaction_date, ' ') AS moment, trim(quantity, ' ') AS amount
    FROM transaction_feed
),
feed AS (
    SELECT line_id, sent_at,
           CASE WHEN store SIMILAR TO '[0-9]{1,18}' THEN store::BIGINT::VARCHAR END AS pdv,
           CASE WHEN product SIMILAR TO '[0-9]{1,18}' THEN product::BIGINT::VARCHAR END AS produto,
           CASE WHEN moment SIMILAR TO '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?'
                 AND moment[1:4] BETWEEN '1900' AND '2099' AND moment[12:13] < '24'
                THEN try_cast(moment AS TIMESTAMP) END AS sold_at,
           CASE WHEN amount SIMILAR TO '-?\d{1,9}(\.\d{1,9})?' THEN amount::DOUBLE END AS quantity,
           CASE WHEN pdv IS NULL THEN 'bad_store' WHEN produto IS NULL THEN 'bad_product'
                WHEN sold_at IS NULL THEN 'bad_date' WHEN quantity IS NULL THEN 'bad_quantity'
                ELSE 'accepted' END AS status
    FROM trimmed_feed
)
"""

PANEL_COLUMNS = "week, pdv, produto, quantidade"
STATISTIC_COLUMNS = "COLUMNS('^(pdv|prod)_(mean|std|min|max|count)')"
HISTORY_COLUMNS = "COLUMNS('^quantidade_')"
CODE_COLUMNS = "COLUMNS('_encoded$')"
MEAN_AS_HISTORY = """
    pair_mean AS quantidade_lag_1, pair_mean AS quantidade_lag_2, pair_mean AS quantidade_lag_3,
    pair_mean AS quantidade_lag_4, pair_mean AS quantidade_ma_2, pair_mean AS quantidade_ma_4,
    pair_mean AS quantidade_ma_8
"""


def build_query(body: str) -> str:
    """A complete statement in which ``body`` can use any of the shared relations above."""
    return f"WITH {_SHARED_CTES} SELECT * FROM ({body})"
