WITH RECURSIVE texts AS (
    SELECT min(doc_id) AS id, list(doc_id) AS ids, count(*) AS copies, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
    GROUP BY text
),
shingles AS (
    SELECT DISTINCT id, unnest([
        array_to_string(words[start : start + 4], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles
),
links AS (
    SELECT one.id, other.id AS partner, one.size
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.id, other.id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached AS (
    SELECT id, partner FROM links
    UNION
    SELECT reached.id, links.partner FROM reached JOIN links ON links.id = reached.partner
),
components AS (
    SELECT id, min(partner) AS component_id FROM reached GROUP BY id
),
counted AS (
    SELECT links.id, size, sum(copies) - 1 AS n_links
    FROM links JOIN texts ON texts.id = partner
    GROUP BY links.id, size
)
SELECT
    doc_id,
    coalesce(size, 0) AS n_shingles,
    coalesce(component_id, doc_id) AS component_id,
    coalesce(n_links, 0)::BIGINT AS n_links
FROM (SELECT id, unnest(ids) AS doc_id FROM texts)
LEFT JOIN counted USING (id)
LEFT JOIN components USING (id)
