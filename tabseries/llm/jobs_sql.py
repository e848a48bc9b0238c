"""DuckDB reference queries for the corpus jobs that can be fully expressed in SQL."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWERED = f"translate(coalesce(text, ''), '{_UPPER}', '{_UPPER.lower()}')"


def _shingles_sql(width: int) -> str:
    """Build SQL for the `width`-word shingles of `words`, or one shingle if it has fewer words."""
    starts = f"range(1, if(len(words) = 0, 1, greatest(len(words) - {width} + 2, 2)))"
    return f"list_transform({starts}, lambda i: array_to_string(words[i:i + {width - 1}], ' '))"


ARCHIVE_ROUND_TRIP = """
    SELECT page_id, payload_bytes, payload_digest,
           if(is_copy, 'revisit', 'response') AS record_type, if(is_copy, first, NULL) AS refers_to
    FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
                 min(page_id) OVER (PARTITION BY payload) AS first,
                 payload_bytes >= 100 AND page_id > first AS is_copy
          FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""

DUPLICATE_GROUPS = rf"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct({_shingles_sql(5)}) AS shingles, len(shingles) AS n_shingles
        FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words
              FROM documents)),
    postings AS (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
                 WHERE doc_id IS NOT NULL),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM sets
        UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id, n_shingles, min(origin) AS component_id
    FROM sets LEFT JOIN reached USING (doc_id) GROUP BY ALL"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"

CONTAMINATION_REPORT = f"""
    WITH worded AS (SELECT doc_id, {_WORDS} FROM documents),
    windows AS (
        SELECT item_id, least(len(words), 13) AS width, unnest({_shingles_sql(13)}) AS run
        FROM (SELECT item_id, {_WORDS} FROM benchmark)),
    places AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM worded),
    ahead AS (
        SELECT doc_id, start, list(word) OVER (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
        FROM places),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
        FROM (SELECT *, array_to_string(words[:width], ' ') AS run
              FROM ahead, (SELECT DISTINCT width FROM windows))
        JOIN windows USING (width, run))
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""

# Escaping adds one character per backslash and one per control token.
_ESCAPED = r"\\|</?s>|\[(MORE|ANSWER|TEXT|/?SYS|/?INST|/?ROLE)\]"

CHAT_DIGESTS = f"""
    WITH turns AS (
        SELECT *, row_number() OVER in_order AS place,
               CASE role WHEN lag(role) OVER in_order THEN '[MORE]' WHEN 'system' THEN '[SYS][/SYS]'
                         WHEN 'user' THEN '[INST][/INST]' WHEN 'assistant' THEN '[ANSWER]</s>'
               END AS marks,
               coalesce(length(marks), length('[ROLE][TEXT][/ROLE]' || role)
                                       + len(regexp_extract_all(role, '{_ESCAPED}')))
                   + length(text) + len(regexp_extract_all(text, '{_ESCAPED}')) AS n_chars
        FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
              FROM conversations)
        WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn, role, text)),
    joined AS (
        SELECT conv_id, count(*) AS n_turns, sum(n_chars)::BIGINT AS n_chars,
               string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS all_turns,
               string_agg(if(role = 'assistant', text, ''), '' ORDER BY place) AS learned
        FROM turns GROUP BY conv_id)
    SELECT conv_id, n_turns, sha256(all_turns) AS turns_sha256, length(learned) AS loss_chars,
           sha256(learned) AS loss_sha256, length('<s>') + n_chars AS formatted_chars
    FROM joined"""

# Symmetric delete: words at edit distance 1 are equal after deleting at most one letter from each.
SPELLING_VARIANTS = rf"""
    WITH RECURSIVE words AS (
        SELECT word, count(*) AS n
        FROM (SELECT unnest(regexp_extract_all({_LOWERED}, '[a-z\x{{C0}}-\x{{FF}}]+')) AS word
              FROM documents)
        WHERE length(word) >= 5 GROUP BY word HAVING n >= 3),
    gaps AS (
        SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
        FROM (SELECT word, unnest(range(length(word))) AS place FROM words)),
    deletions AS (SELECT word, rest AS other FROM gaps WHERE rest IN (SELECT word FROM words)),
    near AS (
        SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (place, rest)
        WHERE a.word <> b.word
        UNION SELECT word, other FROM deletions UNION SELECT other, word FROM deletions),
    forms AS (
        SELECT w.word, w.n, count(other) AS n_near,
               if(max(o.n) >= 2 * w.n, max(o.n), NULL) AS form_n,
               if(form_n IS NULL, NULL, first(other ORDER BY o.n DESC, other)) AS form
        FROM words w LEFT JOIN near USING (word) LEFT JOIN words o ON o.word = other
        GROUP BY w.word, w.n),
    roots AS (
        SELECT word, word AS root FROM forms WHERE form IS NULL
        UNION ALL SELECT forms.word, root FROM forms JOIN roots ON form = roots.word)
    SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
    SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
    FROM (SELECT q.vec_id AS query_id, c.vec_id,
                 list_inner_product(q.vector, c.vector)::BIGINT AS score
          FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id)
    WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
    QUALIFY rank <= 10"""


def _smoothed_probability_sql(partition_cols: str) -> str:
    return (
        f"1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY {partition_cols})"
    )


SOURCE_DIVERGENCE = rf"""
    WITH texts AS (
        SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang,
               coalesce(source, '') AS source,
               regexp_extract_all({_LOWERED}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
        FROM documents),
    tokens AS (SELECT doc, lang, source, unnest(terms) AS term FROM texts),
    groups AS (SELECT DISTINCT lang, source FROM texts),
    kept AS (
        SELECT lang, term, {_smoothed_probability_sql("lang")} AS q
        FROM (SELECT lang, term, count(*) AS n FROM tokens GROUP BY ALL
              HAVING count(DISTINCT doc) >= 3)),
    shares AS (
        SELECT *, {_smoothed_probability_sql("lang, source")} AS p
        FROM (SELECT lang, source, term, q, count(doc) AS n
              FROM groups JOIN kept USING (lang) LEFT JOIN tokens USING (lang, source, term)
              GROUP BY ALL)),
    sums AS (
        SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
        FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
    gaps AS (
        SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
        FROM groups JOIN (SELECT lang, source AS item FROM groups) USING (lang)
        LEFT JOIN sums USING (lang, source, item) WHERE source <> item
        UNION ALL
        SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT
        FROM shares WHERE n > 0 AND p > q)
    SELECT *, (row_number() OVER (
        PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
    FROM gaps QUALIFY part = 'pair' OR rank <= 200"""
