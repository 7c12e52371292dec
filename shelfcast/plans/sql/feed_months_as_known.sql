-- Feed units per store code, department and month as known at each month end.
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
depts AS (SELECT store_id, item_id, min(dept_id) AS dept_id FROM store_item_days GROUP BY ALL),
ends AS (
  SELECT DISTINCT CAST(date_trunc('month', date) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS known_at
  FROM calendar_days WHERE date >= (SELECT date_trunc('month', last_date) FROM last_day)
),
final AS (
  SELECT store_id, item_id, sale_date, arg_max(qty, (arrived_at, rec_id)) AS qty FROM valid GROUP BY ALL
),
seen AS (
  SELECT known_at, store_id, item_id, sale_date, arg_max(qty, (arrived_at, rec_id)) AS qty
  FROM valid JOIN ends ON epoch_us(arrived_at) < (known_at - DATE '1970-01-01' + 1) * 86400000000
  GROUP BY ALL
)
SELECT e.known_at, f.store_id, d.dept_id, CAST(date_trunc('month', f.sale_date) AS DATE) AS month,
       CAST(coalesce(sum(k.qty), 0) AS BIGINT) AS known_units, CAST(sum(f.qty) AS BIGINT) AS final_units,
       CAST(sum(f.qty) - coalesce(sum(k.qty), 0) AS BIGINT) AS still_to_come
FROM final f
JOIN depts d USING (store_id, item_id)
JOIN ends e ON date_trunc('month', f.sale_date) <= e.known_at
LEFT JOIN seen k ON k.known_at = e.known_at AND k.store_id = f.store_id AND k.item_id = f.item_id
  AND k.sale_date = f.sale_date
GROUP BY ALL
