WITH records AS (SELECT * EXCLUDE (response_id, _list_idx, load_ts), load_ts FROM typed_results),
stored AS (SELECT * EXCLUDE (_row_id, _load_id) FROM raw_results),
marks AS (
    SELECT load_ts, greatest(
        TIMESTAMPTZ '2000-01-01 00:00:00+00',
        (SELECT max(taken_at) FROM stored),
        (SELECT max(taken_at) FROM records WHERE records.load_ts < loads.load_ts)) AS mark
    FROM (SELECT DISTINCT load_ts FROM records) AS loads
),
deliveries AS (
    SELECT *, min(load_ts) OVER (
        PARTITION BY _waters_id, taken_at,
        algal_id, escherichia_coli_assess_id, escherichia_coli_count, escherichia_coli_prefix,
        intestinal_enterococci_assess_id, intestinal_enterococci_count, intestinal_enterococci_prefix, water_temp
    ) AS first_seen
    FROM (SELECT * FROM records UNION ALL BY NAME SELECT *, TIMESTAMPTZ '-infinity' AS load_ts FROM stored)
)
SELECT deliveries.* EXCLUDE (first_seen)
FROM deliveries JOIN marks USING (load_ts)
WHERE taken_at > mark OR (taken_at = mark AND first_seen = load_ts)
