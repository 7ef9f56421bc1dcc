"""Simple DuckDB SQL reference implementations of the deduplication queries, over a ``documents`` table."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE lowered AS (
        SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents),
    sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[i : i + 4], ' ')
            FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
        FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered)),
    held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reached(origin, doc_id) AS (
        SELECT doc_id, doc_id FROM sets UNION SELECT origin, other FROM reached JOIN links USING (doc_id))
    SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id
    FROM sets JOIN reached USING (doc_id) GROUP BY ALL"""

WORDS_WITHOUT_REPEATED_PASSAGES = f"""
    WITH placed AS (
        SELECT doc_id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
        FROM placed),
    judged AS (SELECT *, place + 50 <= size AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS seen FROM windows),
    marked AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

EXACT_DUPLICATES = r"""
    SELECT doc_id, first(doc_id) OVER (PARTITION BY digest ORDER BY length(text) DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY digest) AS group_size, doc_id = keep_id AS kept, digest AS text_sha256
    FROM (SELECT doc_id, text, sha256(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS digest
          FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents))"""
