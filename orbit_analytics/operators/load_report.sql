-- Download outcome of every requested object.
WITH items AS (
    SELECT fetch_id, launch_id, page_number, fetched_at,
           unnest(data) AS item, generate_subscripts(data, 1) - 1 AS item_pos
    FROM catalogue_pages
), payloads AS (
    SELECT *, row_number() OVER (PARTITION BY item.attributes.satno
                                 ORDER BY fetched_at DESC, fetch_id DESC, page_number DESC, item_pos DESC) AS rn
    FROM items
    WHERE item.attributes.objectClass = 'Payload' AND item.attributes.satno >= 1
), catalogue AS (
    SELECT item.attributes.satno AS norad_id, launch_id, item.attributes.cosparId AS cospar_id,
           item.attributes.vimpelId AS vimpel_id, item.attributes.name AS name, item.attributes.shape AS shape,
           item.attributes.mass AS mass_kg, item.attributes.width AS width_m, item.attributes.height AS height_m,
           item.attributes.depth AS depth_m, item.attributes.diameter AS diameter_m,
           item.attributes.xSectAvg AS area_avg_m2, item.attributes.xSectMax AS area_max_m2,
           item.attributes.xSectMin AS area_min_m2, item.attributes.span AS span_m,
           COALESCE(TRY_CAST(NULLIF(regexp_extract(item.attributes.shape, '\+ (\d+) Ant', 1), '') AS INTEGER), 0) AS antennas,
           COALESCE(TRY_CAST(NULLIF(regexp_extract(item.attributes.shape, '\+ (\d+) Pan', 1), '') AS INTEGER), 0) AS panels,
           COALESCE(TRY_CAST(NULLIF(regexp_extract(item.attributes.shape, '\+ (\d+) Rod', 1), '') AS INTEGER), 0) AS rods,
           item.attributes.height * item.attributes.width * item.attributes.depth AS volume_m3
    FROM payloads WHERE rn = 1
),
objs AS (SELECT r.request_id, c.norad_id FROM run_requests r JOIN catalogue c ON r.launch_id = c.launch_id),
att AS (
    SELECT request_id, norad_cat_id AS norad_id, count(*) AS attempts,
           arg_max(http_status, attempt_id) AS last_status, arg_max(error, attempt_id) AS last_error,
           bool_or(http_status = 200 AND body_bytes > 2) AS loaded, bool_or(http_status = 200) AS any200,
           arg_max(rows_returned, CASE WHEN http_status = 200 AND body_bytes > 2 THEN attempt_id END) AS rows_returned
    FROM fetch_log GROUP BY 1, 2
)
SELECT o.request_id, o.norad_id, CAST(COALESCE(a.attempts, 0) AS BIGINT) AS attempts, a.last_status, a.last_error,
       CASE WHEN o.norad_id IN (SELECT norad_cat_id FROM ignore_list WHERE norad_cat_id IS NOT NULL) THEN 'ignored'
            WHEN a.attempts IS NULL THEN 'not_attempted'
            WHEN a.loaded THEN 'loaded' WHEN a.any200 THEN 'empty' ELSE 'failed' END AS outcome,
       a.rows_returned
FROM objs o LEFT JOIN att a USING (request_id, norad_id)
