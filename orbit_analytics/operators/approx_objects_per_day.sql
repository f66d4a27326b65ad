-- Distinct objects per epoch day (exact).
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
)
SELECT CAST(epoch AS DATE) AS day, count(DISTINCT norad_id) AS n_objects FROM history GROUP BY 1
