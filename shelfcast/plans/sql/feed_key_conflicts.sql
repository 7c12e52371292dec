-- Store-item-days reported by two or more distinct records: first and last report.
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
)
SELECT store_id, item_id, sale_date, CAST(count(*) AS INTEGER) AS versions,
       arg_min(qty, (arrived_at, rec_id)) AS first_qty,
       arg_max(qty, (arrived_at, rec_id)) AS last_qty,
       min(arrived_at) AS first_arrived,
       max(arrived_at) AS last_arrived
FROM valid GROUP BY ALL HAVING count(*) > 1
