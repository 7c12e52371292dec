-- Runs of days without a sale after an item's first one, where its usual sales make at least 7 lost units.
WITH cells AS (
  SELECT item_id, store_id, dept_id, c.date, qty
  FROM (SELECT DISTINCT * FROM store_item_days)
  UNPIVOT (qty FOR d IN (COLUMNS('^d_[0-9]+$'))) JOIN calendar_days c USING (d)
),
opened AS (SELECT DISTINCT date FROM cells WHERE qty > 0),
started AS (
  SELECT *, count(*) FILTER (WHERE qty > 0) OVER (PARTITION BY item_id, store_id ORDER BY date) AS sales
  FROM cells SEMI JOIN opened USING (date)
),
counted AS (
  SELECT *, avg(qty) OVER (PARTITION BY item_id, store_id ORDER BY date ROWS 27 PRECEDING) AS mean
  FROM started WHERE sales > 0
),
gaps AS (
  SELECT item_id, store_id, dept_id, min(date) FILTER (WHERE qty <= 0) AS first_day, max(date) FILTER (WHERE qty <= 0) AS last_day,
         (count(*) - 1)::INTEGER AS days, max(mean) FILTER (WHERE qty > 0) AS usual,
         sales < max(sales) OVER (PARTITION BY item_id, store_id) AS ended
  FROM counted GROUP BY item_id, store_id, dept_id, sales
)
SELECT item_id, store_id, dept_id, first_day, last_day, days, usual, usual * days AS lost_units, ended
FROM gaps WHERE round(usual * days, 9) >= 7
