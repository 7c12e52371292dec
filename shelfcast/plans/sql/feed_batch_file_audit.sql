-- Per delivered file: rows, distinct records, repeats, quarantined records, arrival span.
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
SELECT f.batch_file,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT f.rec_id) AS BIGINT) AS distinct_recs,
       CAST(count(*) - count(DISTINCT f.rec_id) AS BIGINT) AS repeated,
       CAST(count(DISTINCT f.rec_id) FILTER (WHERE c.reason IS NOT NULL) AS BIGINT) AS quarantined,
       min(f.arrived_at) AS first_arrived,
       max(f.arrived_at) AS last_arrived
FROM unit_feed f JOIN (SELECT DISTINCT rec_id, reason FROM classified) c USING (rec_id)
GROUP BY f.batch_file
