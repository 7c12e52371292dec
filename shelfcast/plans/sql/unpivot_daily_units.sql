-- One row per distinct id and day column, with the day's date and retail week; nulls are kept.
SELECT id, item_id, dept_id, cat_id, store_id, state_id, d, c.date, c.wm_yr_wk, qty_sold
FROM (SELECT DISTINCT * FROM store_item_days)
UNPIVOT INCLUDE NULLS (qty_sold FOR d IN (COLUMNS('^d_[0-9]+$')))
LEFT JOIN calendar_days c USING (d)
