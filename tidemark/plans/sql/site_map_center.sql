SELECT avg(latitude) AS latitude, avg(longitude) AS longitude FROM site_map_points
