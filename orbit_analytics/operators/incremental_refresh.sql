-- Recompute-or-skip decision per valid request and object.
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
objs AS (
    SELECT r.request_id, r.window_start, r.window_end, r.force_regen, c.norad_id
    FROM run_requests r JOIN catalogue c ON r.launch_id = c.launch_id
    WHERE r.window_start < r.window_end
      AND c.norad_id NOT IN (SELECT norad_cat_id FROM ignore_list WHERE norad_cat_id IS NOT NULL)
), cover AS (
    SELECT o.request_id, o.norad_id, max(f.file_id) AS stored_file_id
    FROM objs o JOIN stored_files f ON f.norad_cat_id = o.norad_id
     AND f.window_start <= o.window_start AND f.window_end >= o.window_end
    GROUP BY 1, 2
)
SELECT o.request_id, o.norad_id, c.stored_file_id IS NOT NULL AS covered, c.stored_file_id,
       CASE WHEN o.force_regen OR c.stored_file_id IS NULL THEN 'compute' ELSE 'skip' END AS action
FROM objs o LEFT JOIN cover c USING (request_id, norad_id)
