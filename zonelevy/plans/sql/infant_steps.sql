-- The links from an infant to its parent.
SELECT * FROM relations WHERE rel_name = 'INFANT PARCEL' AND pid <> related_pid
