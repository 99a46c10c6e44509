SELECT region, to_timestamp(3600 * floor(epoch_us(sent_at) / 3600000000)) AS hour_start,
  count(*) AS orders, sum(sales) AS total_sales
FROM earliest_messages WHERE region IS NOT NULL AND sent_at IS NOT NULL GROUP BY ALL
