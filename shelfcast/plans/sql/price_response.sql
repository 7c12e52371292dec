-- Least-squares slope through zero of log unit changes on log price changes between weeks that follow each other.
WITH weeks AS (
  SELECT state_id, store_id, cat_id, dept_id, item_id, wm_yr_wk, min(c.date) AS start, sum(qty) AS units
  FROM (SELECT DISTINCT * FROM store_item_days)
  UNPIVOT (qty FOR d IN (COLUMNS('^d_[0-9]+$'))) JOIN calendar_days c USING (d)
  GROUP BY ALL HAVING count(*) = 7 AND sum(qty) > 0
),
priced AS (
  SELECT * FROM weeks JOIN (SELECT DISTINCT store_id, item_id, wm_yr_wk, sell_price FROM week_prices WHERE sell_price > 0)
  USING (store_id, item_id, wm_yr_wk)
),
steps AS (
  SELECT b.state_id, b.store_id, b.cat_id, b.dept_id, b.sell_price <> a.sell_price AS changed,
         ln(b.sell_price::DOUBLE / a.sell_price::DOUBLE) AS x, ln(b.units / a.units) AS y
  FROM priced a JOIN priced b ON a.store_id = b.store_id AND a.item_id = b.item_id AND b.start = a.start + 7
),
slopes AS (
  SELECT store_id, dept_id, sum(x * y) / sum(x * x) AS slope FROM steps GROUP BY ALL HAVING bool_or(changed)
)
SELECT state_id, store_id, cat_id, dept_id, count(*) AS steps, count(*) FILTER (WHERE changed) AS price_changes, slope AS elasticity,
       CASE WHEN count(*) > 1 AND slope IS NOT NULL THEN sqrt(sum(pow(y - slope * x, 2)) / ((count(*) - 1) * sum(x * x))) END AS std_error
FROM steps LEFT JOIN slopes USING (store_id, dept_id)
GROUP BY state_id, store_id, cat_id, dept_id, slope
