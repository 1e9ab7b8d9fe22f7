WITH series AS (
  SELECT DISTINCT symbol, bar_date, close FROM price_bars
  WHERE close IS NOT NULL AND symbol IS NOT NULL AND bar_date IS NOT NULL
), returns AS (
  SELECT symbol, bar_date, close,
         CASE WHEN lag(close) OVER w <> 0 THEN (close - lag(close) OVER w) / lag(close) OVER w END AS daily_return
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
, f AS (SELECT symbol, bar_date FROM (
  SELECT s.symbol, s.bar_date, s.close,
    lag(open, 1) OVER w AS open_1, lag(open, 2) OVER w AS open_2, lag(open, 3) OVER w AS open_3, lag(open, 4) OVER w AS open_4, lag(open, 5) OVER w AS open_5, lag(high, 1) OVER w AS high_1, lag(high, 2) OVER w AS high_2, lag(high, 3) OVER w AS high_3, lag(high, 4) OVER w AS high_4, lag(high, 5) OVER w AS high_5, lag(low, 1) OVER w AS low_1, lag(low, 2) OVER w AS low_2, lag(low, 3) OVER w AS low_3, lag(low, 4) OVER w AS low_4, lag(low, 5) OVER w AS low_5, lag(close, 1) OVER w AS close_1, lag(close, 2) OVER w AS close_2, lag(close, 3) OVER w AS close_3, lag(close, 4) OVER w AS close_4, lag(close, 5) OVER w AS close_5, lag(volume, 1) OVER w AS volume_1, lag(volume, 2) OVER w AS volume_2, lag(volume, 3) OVER w AS volume_3, lag(volume, 4) OVER w AS volume_4, lag(volume, 5) OVER w AS volume_5
  FROM (SELECT DISTINCT symbol, bar_date, open, high, low, close, volume FROM price_bars WHERE close IS NOT NULL AND symbol IS NOT NULL AND bar_date IS NOT NULL) s
  WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)) WHERE open_1 IS NOT NULL AND open_2 IS NOT NULL AND open_3 IS NOT NULL AND open_4 IS NOT NULL AND open_5 IS NOT NULL AND high_1 IS NOT NULL AND high_2 IS NOT NULL AND high_3 IS NOT NULL AND high_4 IS NOT NULL AND high_5 IS NOT NULL AND low_1 IS NOT NULL AND low_2 IS NOT NULL AND low_3 IS NOT NULL AND low_4 IS NOT NULL AND low_5 IS NOT NULL AND close_1 IS NOT NULL AND close_2 IS NOT NULL AND close_3 IS NOT NULL AND close_4 IS NOT NULL AND close_5 IS NOT NULL AND volume_1 IS NOT NULL AND volume_2 IS NOT NULL AND volume_3 IS NOT NULL AND volume_4 IS NOT NULL AND volume_5 IS NOT NULL)
SELECT symbol, bar_date, CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY bar_date)
  <= floor(count(*) OVER (PARTITION BY symbol) * 0.8) THEN 'train' ELSE 'test' END AS split FROM f
