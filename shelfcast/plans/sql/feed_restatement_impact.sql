-- Units as first reported and as resolved, per store code and sale month.
WITH hdr AS (
  SELECT column_name AS d FROM (DESCRIBE store_item_days) WHERE regexp_matches(column_name, '^d_[0-9]+$')
),
last_day AS (SELECT max(date) AS last_date FROM calendar_days JOIN hdr USING (d)),
known AS (SELECT DISTINCT item_id, store_id AS store_code FROM store_item_days),
recs AS (SELECT DISTINCT * FROM unit_feed),
classified AS (
  SELECT r.*, upper(trim(r.store_id)) AS store_code,
         CASE WHEN r.qty IS NULL THEN 'null_qty'
              WHEN r.sale_date NOT IN (SELECT date FROM calendar_days)
                   OR r.sale_date <= (SELECT last_date FROM last_day) THEN 'bad_date'
              WHEN NOT EXISTS (SELECT 1 FROM known k WHERE k.item_id = r.item_id
                               AND k.store_code = upper(trim(r.store_id))) THEN 'unknown_series'
         END AS reason
  FROM recs r
),
valid AS (
  SELECT store_code AS store_id, item_id, sale_date, rec_id, qty, arrived_at
  FROM classified WHERE reason IS NULL
),
days AS (
  SELECT store_id, item_id, sale_date, count(*) AS versions,
         arg_min(qty, (arrived_at, rec_id)) AS first, arg_max(qty, (arrived_at, rec_id)) AS last
  FROM valid GROUP BY ALL
)
SELECT store_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS item_days,
       count(*) FILTER (WHERE versions > 1) AS restated_days,
       CAST(sum(first) AS BIGINT) AS first_units, CAST(sum(last) AS BIGINT) AS resolved_units,
       CAST(sum(last - first) AS BIGINT) AS net_change, CAST(sum(abs(last - first)) AS BIGINT) AS gross_change
FROM days GROUP BY ALL
