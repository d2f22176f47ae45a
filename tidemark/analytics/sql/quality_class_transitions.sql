SELECT *, 100 * n_sites / sum(n_sites) OVER (PARTITION BY year, from_class_id) AS share_pct
FROM (
    SELECT b.year, a.quality_class_id AS from_class_id, b.quality_class_id AS to_class_id, count(*) AS n_sites
    FROM yearly_classes AS a JOIN yearly_classes AS b ON a.id = b.id AND a.year + 1 = b.year
    GROUP BY ALL)
