-- Retail weeks without a price row between the first and the last week of a store and item's prices.
WITH weeks AS (SELECT wm_yr_wk, min(date) AS week_start FROM calendar_days GROUP BY ALL),
priced AS (SELECT DISTINCT store_id, item_id, wm_yr_wk, week_start FROM week_prices JOIN weeks USING (wm_yr_wk)),
spans AS (SELECT store_id, item_id, min(week_start) AS lo, max(week_start) AS hi FROM priced GROUP BY ALL)
SELECT store_id, item_id, w.wm_yr_wk, w.week_start
FROM spans JOIN weeks w ON w.week_start BETWEEN lo AND hi
ANTI JOIN priced p USING (store_id, item_id, wm_yr_wk)
