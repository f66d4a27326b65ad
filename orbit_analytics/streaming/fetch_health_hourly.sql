-- Download attempts per hour by outcome.
SELECT date_trunc('hour', attempted_at) AS hour, count(*) AS n_attempts,
       count(*) FILTER (WHERE http_status = 200 AND body_bytes > 2) AS n_ok,
       count(*) FILTER (WHERE http_status = 200 AND (body_bytes <= 2 OR body_bytes IS NULL)) AS n_empty,
       count(*) FILTER (WHERE http_status = 429) AS n_rate_limited,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS n_server_error,
       count(*) FILTER (WHERE http_status IS NULL) AS n_timeout,
       count(DISTINCT norad_cat_id) AS n_objects
FROM fetch_log GROUP BY 1
