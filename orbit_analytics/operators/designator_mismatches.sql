-- History designator groups the catalogue join would drop.
WITH typed AS (
    SELECT norad_cat_id AS norad_id, TRY_CAST(epoch AS TIMESTAMP) AS epoch, gp_id, object_id AS cospar_id,
           object_name,
           CASE WHEN isnan(mean_motion) THEN NULL ELSE mean_motion END AS mean_motion,
           CASE WHEN isnan(eccentricity) THEN NULL ELSE eccentricity END AS eccentricity,
           CASE WHEN isnan(inclination) THEN NULL ELSE inclination END AS inclination,
           CASE WHEN isnan(ra_of_asc_node) THEN NULL ELSE ra_of_asc_node END AS ra_of_asc_node,
           CASE WHEN isnan(arg_of_pericenter) THEN NULL ELSE arg_of_pericenter END AS arg_of_pericenter,
           CASE WHEN isnan(mean_anomaly) THEN NULL ELSE mean_anomaly END AS mean_anomaly,
           CASE WHEN isnan(bstar) THEN NULL ELSE bstar END AS bstar,
           rcs_size, TRY_CAST(launch_date AS DATE) AS launch_date, tle_line1, tle_line2
    FROM element_sets
    WHERE TRY_CAST(epoch AS TIMESTAMP) IS NOT NULL AND norad_cat_id IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY norad_id, epoch ORDER BY gp_id) AS rn FROM typed
),
history AS (
    SELECT norad_id, epoch, gp_id, cospar_id, object_name, mean_motion, eccentricity, inclination, ra_of_asc_node,
           arg_of_pericenter, mean_anomaly, bstar, rcs_size, launch_date, tle_line1, tle_line2
    FROM ranked WHERE rn = 1
),
items AS (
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
groups AS (
    SELECT norad_id, cospar_id AS hist_cospar_id, count(*) AS n_rows, min(epoch) AS first_epoch, max(epoch) AS last_epoch
    FROM history GROUP BY norad_id, cospar_id
), tagged AS (
    SELECT g.*, c.cospar_id AS catalogue_cospar_id,
           CASE WHEN c.norad_id IS NULL THEN 'uncatalogued'
                WHEN g.hist_cospar_id IS NULL THEN 'null_designator'
                WHEN g.hist_cospar_id IS DISTINCT FROM c.cospar_id THEN 'mismatch' END AS reason
    FROM groups g LEFT JOIN catalogue c ON g.norad_id = c.norad_id
)
SELECT norad_id, hist_cospar_id, catalogue_cospar_id, reason, n_rows, first_epoch, last_epoch
FROM tagged WHERE reason IS NOT NULL
