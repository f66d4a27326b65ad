-- Distinct payloads asked for per run and launch, with run totals.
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
asked AS (SELECT DISTINCT run_name, launch_id FROM run_requests WHERE window_start < window_end),
objs AS (SELECT a.run_name, a.launch_id, c.norad_id FROM asked a LEFT JOIN catalogue c ON a.launch_id = c.launch_id)
SELECT run_name, launch_id, CAST(count(DISTINCT norad_id) AS BIGINT) AS n_objects, false AS over_limit
FROM objs GROUP BY run_name, launch_id
UNION ALL
SELECT run_name, NULL, CAST(count(DISTINCT norad_id) AS BIGINT), false FROM objs GROUP BY run_name
