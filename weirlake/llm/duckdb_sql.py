"""DuckDB SQL equivalents of ``queries``, for the parts that can be expressed in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

_WORDS_CTE = f"""
    words AS (
        SELECT doc_id, coalesce(text, '') AS text,
               regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words
        FROM documents),
    places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words)"""


def _windows_cte(length: int) -> str:
    return f"""
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
        FROM places
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)
        QUALIFY count(*) OVER ahead = {length})"""


TEXT_COUNTS = f"""
    WITH {_WORDS_CTE}, {_windows_cte(5)},
    repeats AS (
        SELECT doc_id, count(DISTINCT covered) AS n
        FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered
              FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1))
        GROUP BY doc_id),
    lines AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS n
        FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM words)
        WHERE regexp_matches(line, {_WORD_PATTERN})
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(lines.n, 0) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM words LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)"""

# Requires a held_out table of the ids excluded from training, because DuckDB has no CRC-32.
UNIGRAM_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, doc_id IN (FROM held_out) AS held_out,
               unnest(regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_ARGS}), {_WORD_PATTERN})
                      || [' ']) AS token
        FROM documents),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
           (SELECT n FROM totals) AS train_tokens,
           fsum(log10((coalesce(c, 0) + 0.1::DOUBLE)
                      / (SELECT n + 0.1::DOUBLE * (v + 1) FROM totals))) AS base_score
    FROM tokens LEFT JOIN counts USING (token)
    GROUP BY doc_id, held_out"""

WORDS_WITHOUT_REPEATS = f"""
    WITH {_WORDS_CTE}, {_windows_cte(20)},
    removed AS (
        SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place
        FROM (FROM windows
              QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1)),
    kept AS (
        SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS remainder
        FROM places ANTI JOIN removed USING (doc_id, place)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed,
           sha256(coalesce(remainder, '')) AS kept_sha256
    FROM words LEFT JOIN kept USING (doc_id)"""

PAGE_VERDICTS = f"""
    WITH rules(site, section, verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
               ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'),
               ('com', '/de/', 'block')),
    urls AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_ARGS}) AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, site || section AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, section)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || section) DESC) = 1"""
