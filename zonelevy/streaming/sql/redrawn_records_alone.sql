-- The records that the feed creates or replaces, each under a pid of its own.
SELECT * REPLACE (object_id::TEXT AS pid) FROM redrawn_parcels
