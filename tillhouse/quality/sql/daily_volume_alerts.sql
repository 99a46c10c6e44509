WITH trading_days AS (
  SELECT region, order_date AS day, count(*) AS orders
  FROM history_orders WHERE region IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
),
-- The null region is the whole company.
series AS (SELECT * FROM trading_days UNION ALL SELECT NULL, day, sum(orders) FROM trading_days GROUP BY day),
watched AS (
  SELECT max(day) AS last_day FROM (
    SELECT day FROM series WHERE region IS NULL QUALIFY day - lag(day) OVER (ORDER BY day) <= 7
  )
),
gaps AS (
  SELECT region, day AS since, least(lead(day) OVER by_day - 1, last_day) AS until,
    least(ceil((day - min(day) OVER by_day + 1) / 7), 16) AS weeks,
    sum(orders) OVER (by_day RANGE INTERVAL 111 DAYS PRECEDING) AS evidence
  FROM series, watched WHERE last_day IS NOT NULL WINDOW by_day AS (PARTITION BY region ORDER BY day)
),
idle AS (SELECT *, unnest(generate_series(since + 1, until, INTERVAL 1 DAY))::DATE AS day FROM gaps),
expected AS (
  SELECT idle.region, since, idle.day, evidence, coalesce(sum(series.orders), 0) / weeks AS usual_orders
  FROM idle LEFT JOIN series ON idle.region IS NOT DISTINCT FROM series.region
    AND dayofweek(idle.day) = dayofweek(series.day) AND since - series.day BETWEEN 0 AND 111
  GROUP BY idle.region, since, idle.day, weeks, evidence
),
judged AS (
  SELECT *, evidence * ln(1 + sum(usual_orders) OVER (PARTITION BY region, since) / evidence) >= 12 AS is_outage
  FROM expected
),
compared AS (
  SELECT today.*, median(earlier.orders)::DOUBLE AS usual_orders
  FROM trading_days today JOIN trading_days earlier
    ON today.region = earlier.region AND today.day - earlier.day IN (7, 14, 21, 28, 35, 42, 49, 56)
  GROUP BY ALL HAVING count(*) >= 4
)
SELECT *, if(orders < usual_orders, 'low', 'high') AS alert FROM compared
WHERE (orders * 2 < usual_orders OR orders > usual_orders * 2) AND abs(orders - usual_orders) > 4 * sqrt(usual_orders + 1)
UNION ALL
SELECT region, day, 0, usual_orders, 'silent' FROM judged
WHERE region IS NOT NULL AND (is_outage OR day IN (SELECT day FROM judged WHERE region IS NULL AND is_outage))
