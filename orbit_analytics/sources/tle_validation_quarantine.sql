-- Records failing a text check, once per gp_id, with the first failed check.
WITH checked AS (
    SELECT gp_id, norad_cat_id, tle_line1 AS l1, tle_line2 AS l2, TRY_CAST(epoch AS TIMESTAMP) AS ts,
           (SELECT sum(CASE WHEN c = '-' THEN 1 WHEN c BETWEEN '0' AND '9' THEN CAST(c AS INTEGER) ELSE 0 END)
            FROM unnest(string_split(substr(tle_line1, 1, 68), '')) AS t(c)) % 10 AS sum1,
           (SELECT sum(CASE WHEN c = '-' THEN 1 WHEN c BETWEEN '0' AND '9' THEN CAST(c AS INTEGER) ELSE 0 END)
            FROM unnest(string_split(substr(tle_line2, 1, 68), '')) AS t(c)) % 10 AS sum2,
           TRY_CAST(trim(substr(tle_line1, 19, 2)) AS INTEGER) AS yy,
           TRY_CAST(trim(substr(tle_line1, 21, 12)) AS DECIMAL(20, 10)) AS day_of_year
    FROM element_sets
), reasons AS (
    SELECT gp_id, norad_cat_id AS norad_id,
           CASE WHEN l1 IS NULL OR l2 IS NULL THEN 'missing'
                WHEN length(l1) <> 69 OR length(l2) <> 69 THEN 'length'
                WHEN substr(l1, 1, 2) <> '1 ' OR substr(l2, 1, 2) <> '2 ' THEN 'line_number'
                WHEN sum1 IS DISTINCT FROM TRY_CAST(substr(l1, 69, 1) AS INTEGER)
                  OR sum2 IS DISTINCT FROM TRY_CAST(substr(l2, 69, 1) AS INTEGER) THEN 'checksum'
                WHEN substr(l1, 3, 5) <> substr(l2, 3, 5) OR substr(l1, 3, 5) <> lpad(CAST(norad_cat_id AS VARCHAR), 5, '0')
                  THEN 'catalogue_number'
                WHEN yy IS NULL OR day_of_year IS NULL OR ts IS NULL
                  OR abs(date_diff('microsecond', ts,
                         make_timestamp(CASE WHEN yy < 57 THEN 2000 + yy ELSE 1900 + yy END, 1, 1, 0, 0, 0)
                         + to_microseconds(CAST(round((day_of_year - 1) * 86400000000) AS BIGINT)))) > 1000
                  THEN 'epoch' END AS reason
    FROM checked
)
SELECT gp_id, any_value(norad_id) AS norad_id, any_value(reason) AS reason
FROM reasons WHERE reason IS NOT NULL GROUP BY gp_id
