-- Each listing's fact from the latest snapshot that it appears in.
SELECT * FROM facts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC) = 1
