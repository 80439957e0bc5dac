"""Equivalent DuckDB queries for the reports that can be expressed in plain SQL."""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER in_text,
        lead(word, 2) OVER in_text, lead(word, 3) OVER in_text) AS shingle
    FROM words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR place + 3 <= n_words
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS n_common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT doc_a, doc_b
    FROM common JOIN sizes a ON a.doc_id = doc_a JOIN sizes b ON b.doc_id = doc_b
    WHERE 100 * n_common >= 85 * (a.n_shingles + b.n_shingles - n_common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, doc_b FROM reached JOIN links ON doc_a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

FORMATTED_CHATS = r"""
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), placed AS MATERIALIZED (
    SELECT conv_id, role, md5(role) || md5(text) AS content,
        [regexp_replace(part, '<(\|im_(start|end)\|>)', '<\\\1', 'g') FOR part IN [role, text]]
            AS defused,
        '<|im_start|>' || defused[1] || chr(10) AS header,
        defused[2] || '<|im_end|>' || chr(10) AS body,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, md5(text)) AS place
    FROM turns
), wholes AS MATERIALIZED (
    SELECT conv_id, string_agg(content, '' ORDER BY place) AS content FROM placed GROUP BY conv_id
), superseded AS (
    SELECT a.conv_id FROM wholes a JOIN wholes b ON left(a.content, 64) = left(b.content, 64)
    WHERE starts_with(b.content, a.content) AND (a.content <> b.content OR b.conv_id < a.conv_id)
), measured AS (
    SELECT *, count(*) OVER (PARTITION BY conv_id) AS n_turns,
        (sum(length(header || body)) OVER (PARTITION BY conv_id ORDER BY place))::BIGINT AS stop
    FROM placed ANTI JOIN superseded USING (conv_id)
)
SELECT conv_id, place, n_turns, header || body AS text, stop - length(header || body) AS start,
    if(role = 'assistant', {'start': stop - length(body), 'end': stop}, NULL) AS loss_span
FROM measured
"""
