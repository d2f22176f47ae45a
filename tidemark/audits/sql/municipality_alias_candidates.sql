WITH names AS (
    SELECT municipality_raw, count(DISTINCT id) AS n_sites, count(DISTINCT r._row_id) AS n_samples
    FROM placed_sites LEFT JOIN raw_results AS r ON _waters_id = id
    WHERE municipality IS NULL AND municipality_raw <> ''
    GROUP BY ALL
), spelt AS (
    SELECT municipality_raw, municipality,
        string_split(lower(municipality_raw), '') AS given, string_split(lower(municipality), '') AS official
    FROM names JOIN municipality_master ON abs(length(municipality_raw) - length(municipality)) <= 3
), distances AS (
    -- DuckDB's edit distance counts bytes, so each letter is first replaced by a one-byte stand-in.
    SELECT municipality_raw, municipality AS suggestion, levenshtein(
        array_to_string([chr(list_position(given || official, letter)) FOR letter IN given], ''),
        array_to_string([chr(list_position(given || official, letter)) FOR letter IN official], ''))::INT AS distance
    FROM spelt
)
SELECT DISTINCT ON (municipality_raw) *
FROM names LEFT JOIN (SELECT * FROM distances WHERE distance <= 3) USING (municipality_raw)
ORDER BY distance, suggestion
