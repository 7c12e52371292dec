-- Every hierarchy node's monthly rate series: nine grouping sets over the leaf rates.
WITH hdr AS (
  SELECT column_name AS d FROM (DESCRIBE store_item_days) WHERE regexp_matches(column_name, '^d_[0-9]+$')
),
bounds AS (
  SELECT min(date) AS first_date, max(date) AS last_date FROM calendar_days JOIN hdr USING (d)
),
years AS (SELECT unnest(range(year(first_date), year(last_date) + 1)) AS y FROM bounds),
firsts AS (
  SELECT y, m, make_date(y, m, 1) AS f FROM years, (VALUES (1), (2), (5), (9), (10), (11)) t(m)
),
hol AS (
  SELECT make_date(y, 1, 1) AS date FROM years
  UNION ALL SELECT make_date(y, 7, 4) FROM years
  UNION ALL SELECT make_date(y, 11, 11) FROM years
  UNION ALL SELECT make_date(y, 12, 25) FROM years
  -- n-th weekday: first such weekday of the month plus 7 * (n - 1) days
  UNION ALL SELECT f + CAST(((8 - isodow(f)) % 7) + 14 AS INTEGER) FROM firsts WHERE m = 1
  UNION ALL SELECT f + CAST(((8 - isodow(f)) % 7) + 14 AS INTEGER) FROM firsts WHERE m = 2
  UNION ALL SELECT f + CAST(((8 - isodow(f)) % 7) AS INTEGER) FROM firsts WHERE m = 9
  UNION ALL SELECT f + CAST(((8 - isodow(f)) % 7) + 7 AS INTEGER) FROM firsts WHERE m = 10
  UNION ALL SELECT f + CAST(((11 - isodow(f)) % 7) + 21 AS INTEGER) FROM firsts WHERE m = 11
  -- last Monday of May
  UNION ALL SELECT CAST(last_day(f) AS DATE) - CAST((isodow(last_day(f)) - 1) AS INTEGER) FROM firsts WHERE m = 5
),
days AS (
  SELECT CAST(unnest(generate_series(CAST(date_trunc('month', first_date) AS DATE),
                                     make_date(year(last_date), 12, 31), INTERVAL 1 DAY)) AS DATE) AS date
  FROM bounds
),
wdays AS (
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(count(*) FILTER (WHERE isodow(date) <= 5 AND date NOT IN (SELECT date FROM hol)) AS INTEGER) AS days
FROM days
GROUP BY 1
),
ids AS (SELECT DISTINCT ON (id) * FROM store_item_days),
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
),
rates AS (
SELECT l.state_id, l.store_id, l.cat_id, l.dept_id, l.month,
       round_even(CAST(l.qty_sold AS DOUBLE) / w.days, 0) + 0.0 AS daily_qty,
       round_even(CAST(l.sales_amount AS DOUBLE) / w.days, 0) + 0.0 AS daily_sales
FROM leaf l LEFT JOIN wdays w USING (month)
)
SELECT cat_id, dept_id, state_id, store_id,
       CAST(8 * grouping(cat_id) + 4 * grouping(dept_id) + 2 * grouping(state_id) + grouping(store_id) AS INTEGER) AS level,
       month, CAST(sum(daily_sales) AS DOUBLE) AS daily_sales, CAST(sum(daily_qty) AS DOUBLE) AS daily_qty
FROM rates
GROUP BY month, ROLLUP (cat_id, dept_id), ROLLUP (state_id, store_id)
