-- The digests of each conversation, taken straight from its turns.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS speaker, coalesce(text, '') AS said
    FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY turn, speaker, said) AS spoken,
           string_agg(if(speaker = 'assistant', said, ''), '' ORDER BY turn, speaker, said) AS learned
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(spoken) AS turns_sha256,
       length(learned) AS loss_chars, sha256(learned) AS loss_sha256
FROM joined
