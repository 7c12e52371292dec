-- Units to date and the estimated month's total, with each day to come at its weekday's mean of the eight latest.
WITH days AS (
  SELECT state_id, store_id, cat_id, dept_id, c.date, date_trunc('month', c.date)::DATE AS month, coalesce(sum(qty), 0)::BIGINT AS units
  FROM (SELECT DISTINCT * FROM store_item_days)
  UNPIVOT INCLUDE NULLS (qty FOR d IN (COLUMNS('^d_[0-9]+$'))) JOIN calendar_days c USING (d)
  GROUP BY ALL
),
usual AS (
  SELECT *, dayofweek(date) AS weekday,
         avg(units) OVER (PARTITION BY store_id, dept_id, dayofweek(date) ORDER BY date ROWS 7 PRECEDING) AS mean,
         sum(units) OVER (PARTITION BY store_id, dept_id, month ORDER BY date)::BIGINT AS to_date,
         sum(units) OVER (PARTITION BY store_id, dept_id, month)::BIGINT AS total
  FROM days
),
history AS (SELECT min(date) AS first, max(date) AS last FROM days),
ahead AS (
  SELECT a.store_id, a.dept_id, a.date, unnest(range(a.date + 1, last_day(a.date) + 1, INTERVAL 1 DAY))::DATE AS later
  FROM usual a
),
filled AS (
  SELECT a.store_id, a.dept_id, a.date, sum(u.mean) AS more
  FROM (SELECT *, dayofweek(later) AS weekday FROM ahead) a
  ASOF JOIN usual u ON a.store_id = u.store_id AND a.dept_id = u.dept_id AND a.weekday = u.weekday AND a.date >= u.date
  GROUP BY ALL
),
found AS (
  SELECT u.*, to_date + coalesce(more, 0) AS estimate, CASE WHEN last_day(u.date) <= last THEN total END AS actual
  FROM usual u LEFT JOIN filled f USING (store_id, dept_id, date), history
  WHERE u.date >= first + 55
)
SELECT state_id, store_id, cat_id, dept_id, date AS as_of, month, to_date, estimate, actual,
       CASE WHEN actual <> 0 THEN 100 * (estimate - actual) / actual END AS error_pct
FROM found
