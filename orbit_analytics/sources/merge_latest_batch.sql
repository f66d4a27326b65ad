-- Stored history with objects of the later batch replaced.
WITH typed AS (
    SELECT norad_cat_id AS norad_id, TRY_CAST(epoch AS TIMESTAMP) AS epoch, gp_id,
           CASE WHEN landed_at < TIMESTAMP '2022-07-01' THEN 'stored' ELSE 'batch' END AS source
    FROM element_sets WHERE TRY_CAST(epoch AS TIMESTAMP) IS NOT NULL AND norad_cat_id IS NOT NULL
), cleaned AS (
    SELECT norad_id, epoch, min(gp_id) AS gp_id, source FROM typed GROUP BY norad_id, epoch, source
)
SELECT * FROM cleaned
WHERE source = 'batch' OR norad_id NOT IN (SELECT norad_id FROM cleaned WHERE source = 'batch')
