-- The ten fixed public holidays of every year of the history, never moved off weekends.
WITH hdr AS (
  SELECT column_name AS d FROM (DESCRIBE store_item_days) WHERE regexp_matches(column_name, '^d_[0-9]+$')
),
bounds AS (
  SELECT min(date) AS first_date, max(date) AS last_date FROM calendar_days JOIN hdr USING (d)
),
years AS (SELECT CAST(unnest(range(year(first_date), year(last_date) + 1)) AS INTEGER) AS y FROM bounds),
f AS (SELECT y, make_date(y, 1, 1) AS jan, make_date(y, 2, 1) AS feb, make_date(y, 5, 31) AS may31,
             make_date(y, 9, 1) AS sep, make_date(y, 10, 1) AS oct, make_date(y, 11, 1) AS nov FROM years),
h AS (
  SELECT y, 'jan01' AS rule, make_date(y, 1, 1) AS date FROM f
  UNION ALL SELECT y, 'jan_mon3', jan + CAST(((8 - isodow(jan)) % 7) + 14 AS INTEGER) FROM f
  UNION ALL SELECT y, 'feb_mon3', feb + CAST(((8 - isodow(feb)) % 7) + 14 AS INTEGER) FROM f
  UNION ALL SELECT y, 'may_mon_last', may31 - CAST(isodow(may31) - 1 AS INTEGER) FROM f
  UNION ALL SELECT y, 'jul04', make_date(y, 7, 4) FROM f
  UNION ALL SELECT y, 'sep_mon1', sep + CAST(((8 - isodow(sep)) % 7) AS INTEGER) FROM f
  UNION ALL SELECT y, 'oct_mon2', oct + CAST(((8 - isodow(oct)) % 7) + 7 AS INTEGER) FROM f
  UNION ALL SELECT y, 'nov11', make_date(y, 11, 11) FROM f
  UNION ALL SELECT y, 'nov_thu4', nov + CAST(((11 - isodow(nov)) % 7) + 21 AS INTEGER) FROM f
  UNION ALL SELECT y, 'dec25', make_date(y, 12, 25) FROM f
)
SELECT y AS year, rule, CAST(date AS DATE) AS date, dayname(date) AS weekday FROM h
