-- Bilinear resize of every well-formed grid to 32x32, half-pixel centres, edges clamped.
WITH p AS (SELECT prediction_id, height, width, logits FROM pixel_logits WHERE len(logits) = height * width),
axes AS (
    SELECT prediction_id, height, width, logits, i, j,
           least(greatest((i + 0.5) * height / 32.0 - 0.5, 0), height - 1) AS uy,
           least(greatest((j + 0.5) * width / 32.0 - 0.5, 0), width - 1) AS ux
    FROM p, range(0, 32) ti(i), range(0, 32) tj(j)
    WHERE NOT (height = 32 AND width = 32)
),
k AS (
    SELECT *, CAST(floor(uy) AS BIGINT) AS ay, least(CAST(floor(uy) AS BIGINT) + 1, height - 1) AS by_,
              CAST(floor(ux) AS BIGINT) AS ax, least(CAST(floor(ux) AS BIGINT) + 1, width - 1) AS bx
    FROM axes
),
v AS (
    SELECT prediction_id, height, width, i * 32 + j AS idx,
           (1 - (uy - ay)) * ((1 - (ux - ax)) * logits[ay * width + ax + 1] + (ux - ax) * logits[ay * width + bx + 1])
         + (uy - ay) * ((1 - (ux - ax)) * logits[by_ * width + ax + 1] + (ux - ax) * logits[by_ * width + bx + 1]) AS val
    FROM k
)
SELECT prediction_id, 32 AS height, 32 AS width, list(CAST(val AS FLOAT) ORDER BY idx) AS logits FROM v GROUP BY prediction_id
UNION ALL
SELECT prediction_id, height, width, logits FROM p WHERE height = 32 AND width = 32
