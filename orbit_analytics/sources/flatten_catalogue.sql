-- One row per item of every catalogue page.
WITH items AS (
    SELECT fetch_id, launch_id, page_number, fetched_at,
           unnest(data) AS item, generate_subscripts(data, 1) - 1 AS item_pos
    FROM catalogue_pages
)
SELECT fetch_id, CAST(item_pos AS INTEGER) AS item_pos, launch_id, page_number, fetched_at, item.id AS item_id,
       item.attributes.satno AS norad_id, item.attributes.cosparId AS cospar_id,
       item.attributes.vimpelId AS vimpel_id, item.attributes.objectClass AS object_class,
       item.attributes.name AS name, item.attributes.shape AS shape, item.attributes.mass AS mass_kg,
       item.attributes.width AS width_m, item.attributes.height AS height_m, item.attributes.depth AS depth_m,
       item.attributes.diameter AS diameter_m, item.attributes.xSectAvg AS area_avg_m2,
       item.attributes.xSectMax AS area_max_m2, item.attributes.xSectMin AS area_min_m2,
       item.attributes.span AS span_m
FROM items
