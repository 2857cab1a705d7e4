WITH RECURSIVE parents AS (
    SELECT child.audio_key, child.size_bytes, k.audio_key AS parent_key
    FROM recordings AS child JOIN copy_keys AS k ON k.copy_key = child.audio_key
    WHERE k.audio_key IN (SELECT audio_key FROM recordings)
), climbed(audio_key, parent_key, root_key, depth, chain_bytes) AS (
    SELECT audio_key, parent_key, parent_key, 1, size_bytes FROM parents
    UNION ALL
    SELECT c.audio_key, c.parent_key, p.parent_key, c.depth + 1, c.chain_bytes + p.size_bytes
    FROM climbed AS c JOIN parents AS p ON p.audio_key = c.root_key
)
SELECT * FROM climbed WHERE root_key NOT IN (SELECT audio_key FROM parents)
