WITH seed(ticker, date, open, high, low, close, volume) AS (VALUES
  ('AAPL', DATE '2025-01-02', 190.00::DECIMAL(12,4), 193.50::DECIMAL(12,4), 189.50::DECIMAL(12,4), 192.30::DECIMAL(12,4), 55000000::BIGINT),
  ('AAPL', DATE '2025-01-03', 192.30::DECIMAL(12,4), 194.10::DECIMAL(12,4), 191.20::DECIMAL(12,4), 193.60::DECIMAL(12,4), 42000000::BIGINT),
  ('MSFT', DATE '2025-01-02', 375.00::DECIMAL(12,4), 379.40::DECIMAL(12,4), 373.10::DECIMAL(12,4), 378.90::DECIMAL(12,4), 21000000::BIGINT))
SELECT ticker, date, open, high, low, close, volume FROM stored_bars
UNION ALL
SELECT * FROM seed s WHERE NOT EXISTS (SELECT 1 FROM stored_bars b WHERE b.ticker = s.ticker AND b.date = s.date)
