SELECT content.* EXCLUDE (entries), len(content.entries)::INT AS n_classifications, _valid_from, _valid_to
FROM merged_profile_versions
