"""Reference SQL (DuckDB dialect) for the warehouse feed jobs (default step 10)."""

STOCK_ALERTS_SQL = """
WITH m AS (SELECT DISTINCT move_id, factory, ware, amount, moved_at FROM stock_movements WHERE amount IS NOT NULL),
r AS (SELECT *, sum(amount) OVER (PARTITION BY factory, ware ORDER BY move_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance FROM m)
SELECT move_id, factory, ware, amount, CAST(balance AS BIGINT) AS balance FROM r
WHERE amount > 0 AND floor(balance / 10.0) > floor((balance - amount) / 10.0)"""

STOCK_BALANCES_SQL = """
WITH m AS (SELECT DISTINCT move_id, factory, ware, amount, moved_at FROM stock_movements WHERE amount IS NOT NULL)
SELECT factory, ware, CAST(sum(amount) AS BIGINT) AS balance, max(move_id) AS last_move_id,
       count(DISTINCT move_id) AS moves
FROM m GROUP BY factory, ware"""

ORDERED_FILTER_SQL = """
SELECT row_number() OVER (ORDER BY move_id) AS ord, move_id, factory, ware, amount, moved_at
FROM stock_movements WHERE amount IS NOT NULL AND amount > 0 AND amount % 2 = 0"""

DAILY_STOCK_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements WHERE amount IS NOT NULL),
grid AS (SELECT CAST(d AS DATE) AS day, factory, ware
         FROM (SELECT DISTINCT factory, ware FROM m), generate_series(DATE '2025-06-01', DATE '2026-02-28', INTERVAL 1 DAY) AS g(d)),
daily AS (SELECT CAST(moved_at AS DATE) AS day, factory, ware, sum(amount) AS moved FROM m GROUP BY ALL)
SELECT g.day, g.factory, g.ware, CAST(coalesce(sum(d.moved) FILTER (d.day = g.day), 0) AS BIGINT) AS moved,
       CAST(coalesce(sum(d.moved), 0) AS BIGINT) AS balance
FROM grid g LEFT JOIN daily d ON d.factory = g.factory AND d.ware = g.ware AND d.day <= g.day
GROUP BY g.day, g.factory, g.ware"""
