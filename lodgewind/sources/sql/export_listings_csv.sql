-- CSV cannot tell an empty text from a null; every other value survives.
SELECT CASE WHEN COLUMNS(* EXCLUDE (landed_at))::TEXT <> '' THEN COLUMNS(* EXCLUDE (landed_at)) END
FROM listings_raw
