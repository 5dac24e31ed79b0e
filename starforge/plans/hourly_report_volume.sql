-- hourly_report_volume: reference result over the project tables, registered as views under their names.
WITH r AS (SELECT epoch_us(received_at) AS recv, security_code, (CASE WHEN regexp_full_match(consulted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN epoch_us(try_strptime(consulted_at, '%Y-%m-%dT%H:%M:%S')) END) AS c FROM report_records),
ok AS (SELECT * FROM r WHERE c IS NOT NULL),
per AS (SELECT recv, max(c) AS latest FROM ok GROUP BY recv),
wm AS (SELECT recv, max(latest) OVER (ORDER BY recv ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM per),
kept AS (SELECT ok.* FROM ok JOIN wm USING (recv) WHERE wm.seen IS NULL OR ok.c >= wm.seen - 45 * 86400000000)
SELECT make_timestamptz((c // 3600000000) * 3600000000) AS window_start, count(*) AS reports, count(DISTINCT security_code) AS customers
FROM kept GROUP BY 1
