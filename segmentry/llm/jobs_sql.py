"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

from segmentry.llm.quality import STOP_WORDS
from segmentry.llm.texts import WHITE_SPACE, WORD

EXACT_GROUPS = """
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

DOCUMENT_QUALITY = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '{WORD}') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{WORD}')]
               AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place,
           word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS spelled
    FROM placed WINDOW text AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    FROM windows WHERE spelled IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, spelled) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS n_covered
    FROM (SELECT row_no, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY row_no
), judged AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(whole, '{WHITE_SPACE}', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           length(regexp_replace(whole, '[^\pL\pM]+', '', 'g')) AS n_letters,
           len(regexp_extract_all(whole, '\p{{Lu}}')) AS n_capitals,
           len([word FOR word IN words IF lower(word) IN {STOP_WORDS}
                AND (word = upper(word) OR word[2:] = lower(word[2:]))]) AS n_stop_words,
           len(lines) AS n_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^[ \t-\r]*[-*•‣◦]')])
               AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t-\r]*$')])
               AS n_ellipsis_lines,
           [rule FOR rule IN [
               IF(n_words < 50, 'length', NULL),
               IF(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
               IF(n_symbols > 0.1 * n_words, 'symbols', NULL),
               IF(n_letters < 0.7 * word_chars, 'letters', NULL),
               IF(n_capitals > 0.3 * n_letters, 'capitals', NULL),
               IF(n_stop_words < 0.05 * n_words, 'stop_words', NULL),
               IF(n_repeat_words > 0.5 * n_words, 'repeated_words', NULL),
               IF(n_dup_lines > 0.3 * n_lines, 'repeated_lines', NULL),
               IF(n_bullet_lines > 0.9 * n_lines, 'bullet_lines', NULL),
               IF(n_ellipsis_lines > 0.3 * n_lines, 'ellipsis_lines', NULL)
           ] IF rule IS NOT NULL] AS failed_rules
    FROM split LEFT JOIN covered USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       len(failed_rules) = 0 AS kept,
       n_letters, n_capitals, n_stop_words, n_lines, n_bullet_lines, n_ellipsis_lines, failed_rules
FROM judged
"""

QUALITY_LOSSES = f"""
WITH broken AS (
    SELECT source, unnest(IF(kept, [NULL], failed_rules)) AS rule, n_words AS words,
           len(failed_rules) <= 1 AS is_alone
    FROM ({DOCUMENT_QUALITY}) JOIN documents USING (doc_id)
)
SELECT source, rule, count(*) AS n_docs, sum(words)::BIGINT AS n_words,
       count(*) FILTER (is_alone) AS n_docs_alone,
       sum(IF(is_alone, words, 0))::BIGINT AS n_words_alone
FROM broken GROUP BY source, rule
"""

# Query template: {vectors} is the name of the input table.
TRAINING_TRIPLETS = """
WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS codes FROM {vectors}
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, r.vec_id, a.label = r.label AS is_same,
           list_inner_product(a.codes, r.codes)::BIGINT AS score
    FROM usable a JOIN usable r ON a.vec_id % 100 = 0 AND a.vec_id != r.vec_id
), positives AS (
    FROM scored WHERE is_same
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT
           AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.is_same AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
"""

EMBEDDING_NEGATIVES = TRAINING_TRIPLETS.format(vectors="embeddings")
