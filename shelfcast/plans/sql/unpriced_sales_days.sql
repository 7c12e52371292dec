-- Days with sales but no price, per store, item and month, and whether the price row or only the price is missing.
WITH days AS (
  SELECT store_id, item_id, CAST(date_trunc('month', c.date) AS DATE) AS month, c.wm_yr_wk, qty_sold
  FROM (UNPIVOT (SELECT DISTINCT * FROM store_item_days) ON COLUMNS('^d_[0-9]+$') INTO NAME d VALUE qty_sold)
  JOIN calendar_days c USING (d)
  WHERE qty_sold > 0
),
prices AS (SELECT DISTINCT store_id, item_id, wm_yr_wk, sell_price, TRUE AS has_row FROM week_prices)
SELECT store_id, item_id, month, CAST(count(*) AS INTEGER) AS unpriced_days, CAST(sum(qty_sold) AS BIGINT) AS unpriced_units,
       CASE count(has_row) WHEN 0 THEN 'no_row' WHEN count(*) THEN 'null_price' ELSE 'mixed' END AS reason
FROM days LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)
WHERE sell_price IS NULL
GROUP BY ALL
