-- For every ordered pair of lines that share a stretch, how much of the first is shared.
-- uses: line_segments
WITH placed AS (
    -- Both ends of the shorter segment b, in metres along and beside the longer segment a.
    SELECT a, b,
        (a.dx * (b.x1 - a.x1) + a.dy * (b.y1 - a.y1)) / a.length_m AS along1,
        (a.dx * (b.x2 - a.x1) + a.dy * (b.y2 - a.y1)) / a.length_m AS along2,
        greatest(least(along1, along2), 0) AS since,
        least(greatest(along1, along2), a.length_m) AS until
    FROM line_segments AS a JOIN line_segments AS b
        ON a.west <= b.east + 1 AND a.east >= b.west - 1
        AND a.south <= b.north + 1 AND a.north >= b.south - 1
    WHERE (a.origin_table, a.objectid) <> (b.origin_table, b.objectid)
        AND a.length_m >= b.length_m AND b.length_m > 0 AND until - since > 0.0011
        AND abs(a.dx * (b.y1 - a.y1) - a.dy * (b.x1 - a.x1)) / a.length_m <= 0.0011
        AND abs(a.dx * (b.y2 - a.y1) - a.dy * (b.x2 - a.x1)) / a.length_m <= 0.0011
), pieces AS (
    SELECT a AS own, b AS other, [since, until] AS ends FROM placed
    UNION ALL
    SELECT b, a, list_sort([(s - along1) / (along2 - along1) * b.length_m FOR s IN [since, until]])
    FROM placed
), steps AS (
    SELECT own.origin_table, own.objectid, own.vertex_no, other.origin_table AS other_table,
        other.objectid AS other_objectid, unnest(ends) AS spot, unnest([1, -1]) AS step
    FROM pieces
), stretches AS (
    SELECT *, sum(step) OVER along AS depth, lead(spot) OVER along - spot AS stretch_m
    FROM steps
    WINDOW along AS (
        PARTITION BY origin_table, objectid, vertex_no, other_table, other_objectid ORDER BY spot)
), totals AS (
    SELECT origin_table, objectid, is_active, sum(length_m) AS length_m
    FROM line_segments GROUP BY ALL
)
SELECT origin_table, objectid, is_active, length_m, other_table, other_objectid,
    sum(stretch_m) AS shared_m, length_m - shared_m <= 0.01 AS is_contained
FROM stretches JOIN totals USING (origin_table, objectid)
WHERE depth > 0 GROUP BY origin_table, objectid, is_active, length_m, other_table, other_objectid
