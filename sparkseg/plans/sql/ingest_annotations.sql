-- Every label row with its validation status.
WITH t AS (SELECT image_id, encoded_pixels, regexp_extract_all(coalesce(encoded_pixels, ''), '\S+') AS toks FROM ship_masks),
n AS (
    SELECT *, len(list_filter(toks, lambda x: NOT regexp_full_match(x, '-?[0-9]+'))) = 0 AS ints,
           [{'s': TRY_CAST(toks[2 * i + 1] AS HUGEINT), 'l': TRY_CAST(toks[2 * i + 2] AS HUGEINT)} for i in range(0, len(toks) // 2)] AS ps
    FROM t
)
SELECT image_id, encoded_pixels,
       CASE WHEN image_id IS NULL THEN 'null_id'
            WHEN len(toks) = 0 THEN 'empty'
            WHEN NOT ints THEN 'not_integer'
            WHEN len(toks) % 2 = 1 THEN 'odd_tokens'
            WHEN len(list_filter(ps, lambda q: q.l < 1)) > 0 THEN 'bad_length'
            WHEN len(list_filter(ps, lambda q: q.s < 1 OR q.s - 1 + q.l > 589824)) > 0 THEN 'out_of_bounds'
            ELSE 'ok' END AS status,
       len(toks) > 0 AS has_ship
FROM n
