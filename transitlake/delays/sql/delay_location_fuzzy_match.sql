-- Every location against every stop name of about its length. DuckDB counts edits in bytes, so
-- each character is first given a one-byte stand-in; this holds for up to 127 characters.
WITH names AS (SELECT DISTINCT lower(nullif(trim(stop_name, ' '), '')) AS text FROM raw_stops),
unknown AS (SELECT lower(location) AS text FROM delays EXCEPT FROM names),
letters AS (
    SELECT DISTINCT unnest(string_split(text, '')) AS letter FROM (FROM names UNION FROM unknown)
),
alphabet AS (
    SELECT string_agg(letter, '' ORDER BY n) AS letters, string_agg(chr(n), '' ORDER BY n) AS bytes
    FROM (SELECT letter, (row_number() OVER ())::INT AS n FROM letters)
),
a AS (SELECT text, translate(text, letters, bytes) AS narrow FROM unknown, alphabet),
b AS (SELECT text, translate(text, letters, bytes) AS narrow FROM names, alphabet)
SELECT a.text AS location, b.text AS stop_name, levenshtein(a.narrow, b.narrow)::INT AS distance
FROM a JOIN b ON length(b.text) BETWEEN length(a.text) - 2 AND length(a.text) + 2
QUALIFY row_number() OVER (PARTITION BY a.text ORDER BY distance, b.text) = 1 AND distance <= 2
