-- replace account_points by junction_points
WITH nodes AS (
    SELECT *, point_id IN (SELECT node_id FROM hydrant_street_reach) AS served,
           point_id IN (SELECT point_id FROM point_hits WHERE layer = 'fire') AS inside
    FROM account_points
)
SELECT point_id AS node_id, x, y, if(served, 'ADD', 'DROP') AS proposal FROM nodes WHERE served <> inside
