-- What must be read back from the formatted examples of each conversation, worked out from its turns.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id,
           count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS everything,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS loss,
           -- Ten characters mark each turn, and a backslash each control string.
           sum(10 + length(url_encode(replace(role, ' ', '_'))) + length(text)
               + len(regexp_extract_all(text, '[<\[]\\*(\||/?s>|/?INST\])'))) AS formatted_chars
    FROM turns
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(everything) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
       formatted_chars::BIGINT AS formatted_chars
FROM joined
