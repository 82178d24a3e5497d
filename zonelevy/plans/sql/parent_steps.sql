-- The links from an infant or a condo unit to its parent.
SELECT * FROM relations WHERE rel_name IN ('INFANT PARCEL', 'CONDO UNIT PARCEL')
