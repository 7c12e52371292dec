-- Raw monthly totals rolled up the crossed hierarchy (nine grouping sets).
WITH ids AS (SELECT DISTINCT ON (id) * FROM store_item_days),
cells AS (SELECT * FROM ids UNPIVOT INCLUDE NULLS (qty_sold FOR d IN (COLUMNS('^d_[0-9]+$')))),
prices AS (
  SELECT store_id, item_id, wm_yr_wk, max(sell_price) AS sell_price FROM week_prices GROUP BY ALL
),
leaf AS (
SELECT state_id, store_id, cat_id, dept_id,
       CAST(date_trunc('month', cal.date) AS DATE) AS month,
       CAST(coalesce(sum(qty_sold), 0) AS BIGINT) AS qty_sold,
       CAST(coalesce(sum(qty_sold * p.sell_price), 0) AS DECIMAL(38, 2)) AS sales_amount
FROM cells
JOIN calendar_days cal USING (d)
LEFT JOIN prices p USING (store_id, item_id, wm_yr_wk)
GROUP BY ALL
)
SELECT cat_id, dept_id, state_id, store_id,
       CAST(8 * grouping(cat_id) + 4 * grouping(dept_id) + 2 * grouping(state_id) + grouping(store_id) AS INTEGER) AS level,
       month, CAST(sum(qty_sold) AS BIGINT) AS qty_sold, CAST(sum(sales_amount) AS DECIMAL(38, 2)) AS sales_amount
FROM leaf
GROUP BY month, ROLLUP (cat_id, dept_id), ROLLUP (state_id, store_id)
