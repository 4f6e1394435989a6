-- Stock ledger applied move by move with a floor at zero (recursive replay per product).
WITH RECURSIVE firsts AS (
  SELECT id, CAST(coalesce(stock, 100) AS BIGINT) AS opening_stock, updated_at AS first_updated FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms, __seq) AS rn FROM product_log
  ) WHERE rn = 1
),
m AS (
  SELECT mv.*, row_number() OVER (PARTITION BY mv.product_id ORDER BY mv.moved_at, mv.move_id) AS k
  FROM (SELECT DISTINCT * FROM stock_moves WHERE delta IS NOT NULL) mv JOIN firsts f ON f.id = mv.product_id
),
replay(product_id, k, stock, last_change) AS (
  SELECT id, 0, opening_stock, CAST(NULL AS TIMESTAMPTZ) FROM firsts
  UNION ALL
  SELECT r.product_id, m.k, greatest(0, r.stock + m.delta),
         CASE WHEN greatest(0, r.stock + m.delta) <> r.stock THEN m.moved_at ELSE r.last_change END
  FROM replay r JOIN m ON m.product_id = r.product_id AND m.k = r.k + 1
),
fin AS (SELECT product_id, arg_max(stock, k) AS stock, max(k) AS moves, arg_max(last_change, k) AS last_change FROM replay GROUP BY product_id)
SELECT f.id, CAST(f.opening_stock AS INTEGER) AS opening_stock, CAST(fin.stock AS INTEGER) AS stock, CAST(fin.moves AS BIGINT) AS moves,
       coalesce(fin.last_change, f.first_updated) AS updated_at
FROM firsts f JOIN fin ON fin.product_id = f.id
