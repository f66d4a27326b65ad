-- Typed fields of every element set decoded from its two lines.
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
cut AS (
    SELECT norad_id, epoch, tle_line1 AS l1, tle_line2 AS l2,
           TRY_CAST(trim(substr(tle_line1, 19, 2)) AS INTEGER) AS yy,
           TRY_CAST(trim(substr(tle_line1, 21, 12)) AS DECIMAL(20, 10)) AS day_of_year
    FROM history
), fields AS (
    SELECT norad_id, epoch, l1, l2,
           CASE WHEN yy IS NOT NULL AND day_of_year IS NOT NULL THEN
               make_timestamp(CASE WHEN yy < 57 THEN 2000 + yy ELSE 1900 + yy END, 1, 1, 0, 0, 0)
               + to_microseconds(CAST(round((day_of_year - 1) * 86400000000) AS BIGINT)) END AS tle_epoch,
           TRY_CAST(trim(substr(l1, 34, 10)) AS DOUBLE) AS ndot_half,
           TRY_CAST(trim(substr(l1, 54, 1)) || '.' || substr(l1, 55, 5) AS DOUBLE)
               * pow(10.0, TRY_CAST(trim(substr(l1, 60, 2)) AS INTEGER)) AS bstar,
           TRY_CAST(trim(substr(l2, 9, 8)) AS DOUBLE) AS inclination_deg,
           TRY_CAST(trim(substr(l2, 18, 8)) AS DOUBLE) AS raan_deg,
           CASE WHEN length(trim(substr(l2, 27, 7))) > 0
                THEN TRY_CAST('0.' || replace(substr(l2, 27, 7), ' ', '0') AS DOUBLE) END AS eccentricity,
           TRY_CAST(trim(substr(l2, 35, 8)) AS DOUBLE) AS argp_deg,
           TRY_CAST(trim(substr(l2, 44, 8)) AS DOUBLE) AS mean_anomaly_deg,
           TRY_CAST(trim(substr(l2, 53, 11)) AS DOUBLE) AS mean_motion_rev_day,
           TRY_CAST(trim(substr(l2, 64, 5)) AS INTEGER) AS rev_number,
           (SELECT sum(CASE WHEN c = '-' THEN 1 WHEN c BETWEEN '0' AND '9' THEN CAST(c AS INTEGER) ELSE 0 END)
            FROM unnest(string_split(substr(l1, 1, 68), '')) AS t(c)) % 10 AS sum1,
           (SELECT sum(CASE WHEN c = '-' THEN 1 WHEN c BETWEEN '0' AND '9' THEN CAST(c AS INTEGER) ELSE 0 END)
            FROM unnest(string_split(substr(l2, 1, 68), '')) AS t(c)) % 10 AS sum2
    FROM cut
)
SELECT norad_id, epoch, tle_epoch, ndot_half, bstar, inclination_deg, raan_deg, eccentricity, argp_deg,
       mean_anomaly_deg, mean_motion_rev_day, rev_number,
       COALESCE(length(l1) = 69 AND length(l2) = 69 AND substr(l1, 1, 2) = '1 ' AND substr(l2, 1, 2) = '2 '
                AND substr(l1, 3, 5) = substr(l2, 3, 5)
                AND sum1 = TRY_CAST(substr(l1, 69, 1) AS INTEGER) AND sum2 = TRY_CAST(substr(l2, 69, 1) AS INTEGER)
                AND tle_epoch IS NOT NULL AND ndot_half IS NOT NULL AND bstar IS NOT NULL
                AND inclination_deg IS NOT NULL AND raan_deg IS NOT NULL AND eccentricity IS NOT NULL
                AND argp_deg IS NOT NULL AND mean_anomaly_deg IS NOT NULL AND mean_motion_rev_day IS NOT NULL
                AND rev_number IS NOT NULL, false) AS valid
FROM fields
