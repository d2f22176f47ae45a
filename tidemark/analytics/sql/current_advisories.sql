SELECT a.*, municipality, nuts2_name AS region
FROM (
    SELECT DISTINCT id, type_id, starts_at, ends_at, description FROM listed_advisories
    WHERE load_ts = (SELECT max(load_ts) FROM listing_responses)
        AND starts_at <= load_ts AND load_ts < coalesce(ends_at, 'infinity')) AS a
LEFT JOIN placed_sites USING (id)
