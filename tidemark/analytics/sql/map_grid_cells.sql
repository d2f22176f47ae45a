SELECT cells_per_degree,
    floor(p.latitude * cells_per_degree)::INT AS cell_row, floor(p.longitude * cells_per_degree)::INT AS cell_col,
    count(*) AS n_points, avg(p.latitude) AS latitude, avg(p.longitude) AS longitude, min(id) AS first_id
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM site_map_points) AS p
WHERE abs(p.latitude) <= 90 AND abs(p.longitude) <= 180
GROUP BY ALL
