"""DuckDB equivalents of the :mod:`skyledger.llm.queries` jobs that can be expressed in SQL. IDs must be unique."""

QUALITY_VERDICTS = r"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ),
    windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
        WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    ),
    repeated AS (
        SELECT doc_id, count(DISTINCT place + shift) AS covered
        FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS shifts(shift)
        GROUP BY 1
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 10 * n_symbols <= n_words
            AND 5 * len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) <= n_words
            AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
            AND word_chars BETWEEN 3 * n_words AND 12 * n_words AS kept
    FROM split LEFT JOIN repeated USING (doc_id)
"""

DEDUPLICATED_LINES = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    ),
    ahead AS (
        SELECT doc_id, list(trimmed) OVER w AS texts, list(number) OVER w AS numbers
        FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed FROM lines)
        WHERE trimmed <> ''
        WINDOW w AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    ),
    later AS (
        SELECT doc_id, numbers[1] AS first_line, numbers[size] AS last_line
        FROM ahead, range(1, 4) AS sizes(size)
        WHERE size <= len(texts) AND (size = 3 OR length(array_to_string(texts[:size], '')) >= 200)
        QUALIFY row_number() OVER (PARTITION BY texts[:size] ORDER BY doc_id, numbers[1]) > 1
    ),
    deleted AS (SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, 1 AS gone FROM later),
    cut AS (
        SELECT doc_id, count(gone) AS lost,
            coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS remaining
        FROM lines LEFT JOIN deleted USING (doc_id, number) GROUP BY 1
    )
    SELECT doc_id, remaining AS text, coalesce(lost, 0) AS n_deleted_lines,
        coalesce(length(documents.text) - length(remaining), 0) AS n_deleted_chars
    FROM documents LEFT JOIN cut USING (doc_id)
"""
