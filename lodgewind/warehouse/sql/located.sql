-- The current listings that have possible coordinates, with these in radians.
SELECT *, radians(latitude) AS phi, radians(longitude) AS lam
FROM newest
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
