-- The zone dimension: distinct id, zone and borough, sorted by id.
SELECT DISTINCT LocationID, Zone, Borough FROM zones ORDER BY LocationID, Zone, Borough
