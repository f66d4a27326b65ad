-- Appendage counts of every distinct shape text.
WITH shapes AS (
    SELECT DISTINCT unnest(data).attributes.shape AS shape FROM catalogue_pages
)
SELECT shape,
       COALESCE(TRY_CAST(NULLIF(regexp_extract(shape, '\+ (\d+) Ant', 1), '') AS INTEGER), 0) AS antennas,
       COALESCE(TRY_CAST(NULLIF(regexp_extract(shape, '\+ (\d+) Pan', 1), '') AS INTEGER), 0) AS panels,
       COALESCE(TRY_CAST(NULLIF(regexp_extract(shape, '\+ (\d+) Rod', 1), '') AS INTEGER), 0) AS rods,
       COALESCE(TRY_CAST(NULLIF(regexp_extract(shape, '\+ (\d+) Dish', 1), '') AS INTEGER), 0) AS dishes
FROM shapes WHERE shape IS NOT NULL
