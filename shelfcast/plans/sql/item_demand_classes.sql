-- Days between sales, variation of quantities and demand class of every item and store.
WITH ids AS (SELECT DISTINCT ON (id) * FROM store_item_days),
cells AS (
  UNPIVOT (SELECT item_id, store_id, dept_id, COLUMNS('^d_[0-9]+$') FROM ids)
  ON COLUMNS('^d_[0-9]+$') INTO NAME d VALUE qty
),
dated AS (SELECT c.*, date FROM cells c JOIN calendar_days USING (d)),
started AS (SELECT *, min(date) FILTER (WHERE qty > 0) OVER (PARTITION BY item_id, store_id) AS first FROM dated),
sums AS (
  SELECT item_id, store_id, count(*) AS days, count(*) FILTER (WHERE qty > 0) AS sale_days,
         round(count(*) / count(*) FILTER (WHERE qty > 0), 9) AS adi,
         round(pow(stddev_pop(qty) FILTER (WHERE qty > 0) / avg(qty) FILTER (WHERE qty > 0), 2), 9) AS cv2
  FROM started WHERE date >= first GROUP BY ALL
)
SELECT i.item_id, i.store_id, i.dept_id, CAST(coalesce(days, 0) AS INTEGER) AS days,
       CAST(coalesce(sale_days, 0) AS INTEGER) AS sale_days, adi, cv2,
       CASE WHEN sale_days IS NULL THEN 'no_demand' WHEN adi < 1.32 AND cv2 < 0.49 THEN 'smooth'
            WHEN cv2 < 0.49 THEN 'intermittent' WHEN adi < 1.32 THEN 'erratic' ELSE 'lumpy' END AS demand_class
FROM ids i LEFT JOIN sums USING (item_id, store_id)
