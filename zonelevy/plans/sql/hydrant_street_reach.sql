WITH RECURSIVE links AS (
    SELECT unnest([from_node, to_node]) AS a, unnest([to_node, from_node]) AS b, length FROM drawn_streets
),
starts AS (
    SELECT unnest([from_node, to_node]) AS node_id, unnest([along, length - along]) AS distance
    FROM hydrant_street_snap JOIN drawn_streets USING (street_id)
),
reached(node_id, distance) USING KEY (node_id) AS (
    SELECT node_id, min(distance) FROM starts WHERE distance <= 400.001 GROUP BY node_id
    UNION ALL
    SELECT b, min(r.distance + length)
    FROM reached r JOIN links ON a = r.node_id LEFT JOIN recurring.reached known ON known.node_id = b
    WHERE r.distance + length <= 400.001 AND coalesce(r.distance + length < known.distance, true) GROUP BY b
)
SELECT node_id, if(distance < 0.001, 0, distance) AS distance FROM reached
