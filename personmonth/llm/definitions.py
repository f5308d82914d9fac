"""DuckDB reference implementations of the corpus queries that can be expressed in SQL.

These queries use brute-force comparisons, so they are only suitable for small tables.
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""

DEDUPLICATED_LINES_SQL = r"""
WITH numbered AS (
    SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INT AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), ahead AS (
    SELECT doc_id, number, list(line) OVER three AS lines, list(number) OVER three AS numbers
    FROM numbered
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later_runs AS (
    SELECT doc_id, number AS first_line, numbers[n] AS last_line
    FROM ahead, unnest(generate_series(1, len(lines))) AS lengths(n)
    WHERE n = 3 OR strlen(array_to_string(lines[:n], '')) >= 200
    QUALIFY row_number() OVER (PARTITION BY lines[:n] ORDER BY doc_id, number) > 1
), deleted AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS gone
    FROM later_runs
)
SELECT doc_id, count(gone) AS n_deleted_lines,
    coalesce(list(numbered.number ORDER BY numbered.number) FILTER (gone), []) AS deleted_lines,
    CASE WHEN count(line) > 0 THEN
        coalesce(string_agg(line, chr(10) ORDER BY numbered.number) FILTER (gone IS NULL), '')
    END AS text
FROM documents LEFT JOIN numbered USING (doc_id) LEFT JOIN deleted USING (doc_id, number)
GROUP BY doc_id
"""

URL_VERDICTS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), places AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM places
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(rule) DESC) = 1
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), strings AS (
    SELECT doc_id, generate_subscripts(digests, 1) AS start, unnest(digests) AS digest
    FROM (
        SELECT doc_id,
            [md5_number(bytes[n:n + 399]) FOR n IN range(1, octet_length(bytes) - 398)] AS digests
        FROM texts)
), repeated AS (
    SELECT *, row_number() OVER (PARTITION BY digest ORDER BY doc_id, start) > 1 AS later
    FROM strings
    QUALIFY count(*) OVER (PARTITION BY digest) > 1
), stepped AS (
    SELECT *, lag(start, 1, -400) OVER (PARTITION BY doc_id ORDER BY start) AS previous,
        lag(start, 1, -400) OVER (PARTITION BY doc_id, later ORDER BY start) AS previous_alike
    FROM repeated
), removed AS (
    SELECT doc_id, sum(least(start - previous, 400)) AS n_removed,
        sum(least(start - previous_alike, 400)) FILTER (later) AS n_removed_later,
        list([greatest(previous + 400, 1), start - 1] ORDER BY start)
            FILTER (start - previous > 400) AS gaps,
        max(start) + 400 AS rest
    FROM stepped
    GROUP BY doc_id
), worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), passages AS (
    SELECT doc_id, generate_subscripts(digests, 1) AS start, unnest(digests) AS digest
    FROM (
        SELECT doc_id, [
            md5_number(array_to_string(words[n:n + 49], ' ')) FOR n IN range(1, len(words) - 48)
        ] AS digests
        FROM worded)
), word_steps AS (
    SELECT doc_id, start - lag(start, 1, -50) OVER (PARTITION BY doc_id ORDER BY start) AS step
    FROM (SELECT * FROM passages QUALIFY count(*) OVER (PARTITION BY digest) > 1)
), repeated_words AS (
    SELECT doc_id, sum(least(step, 50)) AS n_repeated_words FROM word_steps GROUP BY doc_id
)
SELECT doc_id, octet_length(bytes) AS n_bytes, coalesce(n_removed, 0)::BIGINT AS n_removed,
    coalesce(len(gaps), 0) AS n_spans,
    sha256(unhex(concat(
        array_to_string([hex(bytes[gap[1]:gap[2]]) FOR gap IN gaps], ''),
        hex(bytes[coalesce(rest, 1):])))) AS kept_sha256,
    coalesce(n_removed_later, 0)::BIGINT AS n_removed_later,
    coalesce(n_repeated_words, 0)::BIGINT AS n_repeated_words
FROM texts LEFT JOIN removed USING (doc_id) LEFT JOIN repeated_words USING (doc_id)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
