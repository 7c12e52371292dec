-- Wide sales ids with copies, null or negative day values, or hierarchy breaks.
WITH per_id AS (
  SELECT id, CAST(count(*) - 1 AS INTEGER) AS copies,
         min(item_id) AS item_id, min(dept_id) AS dept_id, min(store_id) AS store_id
  FROM store_item_days GROUP BY id
),
cells AS (
  SELECT id, qty FROM (SELECT DISTINCT ON (id) * FROM store_item_days)
  UNPIVOT INCLUDE NULLS (qty FOR d IN (COLUMNS('^d_[0-9]+$')))
),
days AS (
  SELECT id, CAST(count(*) FILTER (WHERE qty IS NULL) AS INTEGER) AS null_days,
         CAST(count(*) FILTER (WHERE qty < 0) AS INTEGER) AS negative_days
  FROM cells GROUP BY id
),
bad_store AS (SELECT store_id FROM store_item_days GROUP BY store_id HAVING count(DISTINCT state_id) > 1),
bad_item AS (SELECT item_id FROM store_item_days GROUP BY item_id HAVING count(DISTINCT dept_id) > 1),
bad_dept AS (SELECT dept_id FROM store_item_days GROUP BY dept_id HAVING count(DISTINCT cat_id) > 1),
flags AS (
  SELECT p.id, p.copies, d.null_days, d.negative_days,
         (p.store_id IN (SELECT store_id FROM bad_store)
          OR p.item_id IN (SELECT item_id FROM bad_item)
          OR p.dept_id IN (SELECT dept_id FROM bad_dept)) AS bad_hierarchy
  FROM per_id p JOIN days d USING (id)
)
SELECT id, copies, null_days, negative_days, bad_hierarchy FROM flags
WHERE copies > 0 OR null_days > 0 OR negative_days > 0 OR bad_hierarchy
