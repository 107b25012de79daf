SELECT CAST(received_at AS DATE) AS arrival_date,
       count(*) AS arrivals,
       count(*) FILTER (WHERE received_at > access_time + INTERVAL 1 HOUR) AS late_rows,
       CAST(max(floor((epoch_us(received_at) - epoch_us(access_time)) / 1e6)) AS BIGINT) AS max_delay_seconds
FROM access_logs
GROUP BY 1
