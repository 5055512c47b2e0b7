"""Reference DuckDB SQL for selected corpus queries. The tests validate the Spark results against it."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(length(text), 0) AS n,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY n DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM texts
"""

# Covers only the pages that match a rule; verdicts for the rest come from a learned model.
URL_RULES_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(url, '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, verdict
FROM urls u JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# Covers everything except the compression band check.
QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS content
    FROM words
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(content) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || name FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) names(name)
    WHERE NOT contains(filter_order, name)
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS bad,
        concat(
            CASE WHEN len(words) < 200 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
            CASE WHEN 100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 2 * length(body) THEN 'C' END,
            CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
            CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
        ) AS failed
    FROM texts
), steps AS (
    SELECT *, filter_order[step] AS name, contains(failed, name) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM judged, orders, range(1, 6) steps(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step,
    count(*) FILTER (NOT gone AND NOT fails) AS kept,
    count(*) FILTER (fails AND NOT gone) AS removed,
    count(*) FILTER (fails AND gone) AS redundant,
    count(*) FILTER (failed = name) AS unique_fails,
    count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
    count(*) FILTER (fails AND NOT gone AND bad) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, name))::BIGINT AS shapley
FROM steps
GROUP BY part, filter_order, step, name
"""

_KMEANS_ASSIGN_SQL = """nearest_{round} AS MATERIALIZED (
    SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS error
    FROM components JOIN entries_{round} USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1
)"""
_KMEANS_UPDATE_SQL = """entries_{next} AS MATERIALIZED (
    SELECT part, entry, place, coalesce(floor(sum(x) / count(x))::BIGINT, old) AS y
    FROM (SELECT part, entry, place, y AS old FROM entries_{round})
    LEFT JOIN (FROM nearest_{round} JOIN components USING (vec_id, part)) USING (part, entry, place)
    GROUP BY part, entry, place, old
)"""
_KMEANS_ITERATIONS_SQL = ", ".join(
    f"{_KMEANS_ASSIGN_SQL}, {_KMEANS_UPDATE_SQL}".format(round=i, next=i + 1)
    for i in range(6)
)

VECTOR_CODES_SQL = f"""
WITH vectors AS (
    SELECT vec_id, embedding, label, row_number() OVER (ORDER BY vec_id) - 1 AS number
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), numbered AS (
    SELECT vec_id, number, len(embedding) AS width, generate_subscripts(embedding, 1) - 1 AS place,
        floor(4096 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM vectors
), components AS MATERIALIZED (
    SELECT vec_id, number, place // (width // 8) AS part, place, x FROM numbered
), entries_0 AS (
    SELECT part, number AS entry, place, x AS y FROM components WHERE number < 16
), {_KMEANS_ITERATIONS_SQL}, {_KMEANS_ASSIGN_SQL.format(round=6)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(n.error)::BIGINT AS error,
    (sum(sum(n.error)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(y, ',' ORDER BY part, entry, place)) FROM entries_6) AS codebooks_sha256
FROM nearest_6 n JOIN vectors USING (vec_id)
GROUP BY vec_id, label
"""
