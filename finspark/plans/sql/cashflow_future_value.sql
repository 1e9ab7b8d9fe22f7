WITH r AS (SELECT *, CASE WHEN amount IS NULL OR rate IS NULL THEN 'MISSING' WHEN periods < 0 THEN 'BAD_PERIODS' END AS reason FROM cash_flows)
SELECT flow_id, CASE WHEN reason IS NULL THEN amount * pow(1 + rate, periods) END AS future_value, reason FROM r
