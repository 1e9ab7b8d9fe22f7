SELECT * FROM price_bars WHERE symbol IS NOT NULL AND bar_date IS NOT NULL AND open IS NOT NULL
  AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
