-- Daily units with the price of their store, item and retail week, and the revenue that follows.
WITH days AS (
  SELECT id, store_id, item_id, c.date, c.wm_yr_wk, qty_sold
  FROM (SELECT DISTINCT * FROM store_item_days)
UNPIVOT INCLUDE NULLS (qty_sold FOR d IN (COLUMNS('^d_[0-9]+$')))
  LEFT JOIN calendar_days c USING (d)
),
prices AS (SELECT DISTINCT store_id, item_id, wm_yr_wk, sell_price FROM week_prices)
SELECT id, store_id, item_id, date, wm_yr_wk, qty_sold, sell_price, CAST(qty_sold * sell_price AS DECIMAL(38,2)) AS revenue
FROM days LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)
