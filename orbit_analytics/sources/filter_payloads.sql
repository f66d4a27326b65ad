-- Payload items with a catalogue number of at least 1.
WITH items AS (
    SELECT fetch_id, launch_id, unnest(data) AS item, generate_subscripts(data, 1) - 1 AS item_pos
    FROM catalogue_pages
)
SELECT fetch_id, CAST(item_pos AS INTEGER) AS item_pos, launch_id, item.attributes.satno AS norad_id,
       item.attributes.cosparId AS cospar_id, item.attributes.objectClass AS object_class,
       item.attributes.name AS name
FROM items
WHERE item.attributes.objectClass = 'Payload' AND item.attributes.satno >= 1
