WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source,
           sum(size)::BIGINT AS source_size,
           CASE row_number() OVER (ORDER BY source NULLS LAST) % 3 WHEN 1 THEN 5 WHEN 2 THEN 2 ELSE 1 END AS weight
    FROM sized
    GROUP BY source
), levels AS (
    -- Sources fill up in order of size per weight. This is what a unit of weight earns if all earlier ones are full.
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER earlier, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER earlier, 0)) AS level
    FROM sources
    WINDOW earlier AS (ORDER BY source_size / weight ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), targets AS (
    SELECT source, source_size, least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target FROM sources
), drawn AS (
    SELECT sized.*, source_size, target,
           coalesce(target / nullif(source_size, 0), 0) AS rate,
           ('0x' || md5('0:' || doc_id)[:13])::BIGINT / 2 ** 52 AS draw,
           (floor(rate) + CASE WHEN draw < rate - floor(rate) THEN 1 ELSE 0 END)::BIGINT AS copies
    FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
)
SELECT doc_id, size, source_size, target, size * copies AS taken, source, copies FROM drawn
