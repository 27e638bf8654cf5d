"""DuckDB SQL reference implementations of the exact queries in ``corpus``."""

from luresift.plans.inputs_sql import (
    VALID_LABELLED_ROWS,
    CORPUS_LANGUAGE,
    NON_BLANK_MESSAGES,
    strip_whitespace,
)

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*"
_QUOTED_FIELD_PATTERN = '(?s)^"((?:[^"]|"")*)"(.*)'

_DECODED_FILES = rf"""
WITH tried AS (SELECT *, try(decode(file_bytes)) AS as_utf8 FROM feed_files),
decoded AS (
    SELECT file_id, source_name,
           CASE WHEN as_utf8 IS NOT NULL THEN 'utf-8' WHEN file_bytes IS NOT NULL THEN 'latin-1' END AS charset,
           coalesce(
               regexp_replace(as_utf8, '^\x{{FEFF}}', ''),
               list_aggregate([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(file_bytes), '..')],
                              'string_agg', '')) AS content
    FROM tried),
lined AS (
    SELECT *, CASE WHEN regexp_full_match(content, '{_RECORD_PATTERN}([\r\n]{_RECORD_PATTERN})*') THEN
                  [regexp_replace(line, '[\r\n]$', '') FOR line IN regexp_extract_all(content, '{_RECORD_PATTERN}([\r\n]|$)')]
              END AS lines
    FROM decoded),
parsed AS (
    SELECT file_id, source_name, charset,
           [[if(cell LIKE '"%',
                replace(regexp_extract(cell, '{_QUOTED_FIELD_PATTERN}', 1), '""', '"') || regexp_extract(cell, '{_QUOTED_FIELD_PATTERN}', 2),
                cell)
             FOR cell IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)]
            FOR line IN list_filter(lines, lambda written: written <> '')] AS records
    FROM lined),
placed AS (
    SELECT *, records[1] AS header, list_reverse([lower(name) FOR name IN records[1]]) AS backwards,
           list_has_all(header, [text_col, label_col]) AS exact,
           if(exact, list_position(header, text_col),
              len(header) + 1 - list_position(backwards, lower(text_col))) AS text_place,
           if(exact, list_position(header, label_col),
              len(header) + 1 - list_position(backwards, lower(label_col))) AS label_place
    FROM parsed LEFT JOIN feed_sources USING (source_name))
SELECT *, CASE WHEN source_rank IS NULL THEN 'unknown_source' WHEN header IS NULL THEN 'unreadable'
               WHEN text_place IS NULL OR label_place IS NULL THEN 'missing_column' ELSE 'ok' END AS status
FROM placed
"""

_FEED_RECORDS = f"""
WITH numbered AS (
    SELECT * EXCLUDE (records), unnest(records[2:]) AS cells, unnest(range(1, len(records))) AS record_no
    FROM ({_DECODED_FILES}) WHERE status = 'ok'),
valued AS (
    SELECT *, nullif(cells[text_place], '') AS text_raw, nullif(cells[label_place], '') AS label_raw,
           {strip_whitespace("text_raw")} AS text,
           CASE lower({strip_whitespace("label_raw")}) WHEN scam_word THEN 1 WHEN legit_word THEN 0 END AS label
    FROM numbered)
SELECT *, {CORPUS_LANGUAGE} AS language,
       CASE WHEN len(cells) > len(header) THEN 'malformed'
            WHEN text_raw IS NULL OR label_raw IS NULL THEN 'null'
            WHEN label IS NULL THEN 'unmapped'
            WHEN script_filter AND language NOT IN ('Hindi', 'Telugu', 'Mixed-Hindi', 'Mixed-Telugu')
                THEN 'filtered'
            ELSE 'usable' END AS fate
FROM valued
"""

PARSE_FEED_FILES = f"""
SELECT file_id, record_no, source_name, text_raw, label_raw FROM ({_FEED_RECORDS}) WHERE fate <> 'malformed'
"""

FEED_FILE_AUDIT = f"""
SELECT file_id, source_name, status, charset, if(status = 'ok', len(records) - 1, 0) AS n_records,
       if(status = 'ok', len(list_filter(records, lambda cells: len(cells) > len(header))), 0) AS n_skipped
FROM ({_DECODED_FILES})
"""

NORMALIZE_FEED_ROWS = f"""
SELECT file_id, record_no, source_name, text, label, language FROM ({_FEED_RECORDS}) WHERE fate = 'usable'
"""

_CURATED_ROWS = f"SELECT * FROM ({VALID_LABELLED_ROWS}) WHERE text IS NOT NULL"

BUILD_CORPUS = f"""
WITH candidates AS (
    SELECT text, label, language, 'curated' AS source, msg_id AS origin_id, 0 AS record_no, 0 AS tier,
           0 AS source_rank
    FROM ({_CURATED_ROWS})
    UNION ALL
    SELECT text, label, language, source_name, file_id, record_no, 1, source_rank
    FROM ({_FEED_RECORDS}) WHERE fate = 'usable')
SELECT text, label, language, source, origin_id, record_no FROM candidates
QUALIFY row_number() OVER (PARTITION BY text ORDER BY tier, source_rank, origin_id, record_no) = 1
"""

FEED_SOURCE_FUNNEL = f"""
WITH files AS (
    SELECT source_name, count(file_id) AS n_files, count(*) FILTER (status <> 'ok') AS n_failed
    FROM feed_sources LEFT JOIN ({FEED_FILE_AUDIT}) USING (source_name) GROUP BY ALL),
kept AS (SELECT origin_id AS file_id, record_no, true AS is_kept FROM ({BUILD_CORPUS}))
SELECT source_name, n_files, n_failed, count(fate) AS n_records,
       count(*) FILTER (fate = 'malformed') AS n_malformed, count(*) FILTER (fate = 'null') AS n_null,
       count(*) FILTER (fate = 'unmapped') AS n_unmapped, count(*) FILTER (fate = 'filtered') AS n_filtered,
       count(*) FILTER (fate = 'usable' AND is_kept IS NULL) AS n_repeated, count(is_kept) AS n_kept
FROM files LEFT JOIN ({_FEED_RECORDS}) USING (source_name) LEFT JOIN kept USING (file_id, record_no)
GROUP BY ALL
"""

CORPUS_BUILD_SUMMARY = f"""
WITH corpus AS ({BUILD_CORPUS}), outside AS ({NORMALIZE_FEED_ROWS})
SELECT 'size' AS breakdown, 'curated' AS item, count(*) AS n FROM ({_CURATED_ROWS})
UNION ALL SELECT 'size', 'external', count(DISTINCT text) FROM outside
UNION ALL SELECT 'size', 'corpus', count(*) FROM corpus
UNION ALL SELECT 'source_language', source_name || '/' || language, count(*) FROM outside GROUP BY 2
UNION ALL SELECT 'class', if(label = 1, 'Scam', 'Legitimate'), count(*) FROM corpus GROUP BY 2
UNION ALL SELECT 'language', language, count(*) FROM corpus WHERE language IS NOT NULL GROUP BY 2
UNION ALL SELECT 'language_class', language || '/' || label, count(*)
          FROM corpus WHERE language IS NOT NULL GROUP BY 2
"""

CORPUS_CSV_ROUNDTRIP = """
SELECT msg_id, nullif(text, '') AS text, label, nullif(language, '') AS language FROM labelled_sms
"""

MERGE_REVIEWS_INTO_CORPUS = f"""
WITH stored AS (FROM ({_CURATED_ROWS}) QUALIFY row_number() OVER (PARTITION BY text ORDER BY msg_id) = 1),
decided AS (
    SELECT text, label, review_id FROM sms_reviews JOIN ({NON_BLANK_MESSAGES}) USING (sms_id) WHERE label IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY reviewed_at DESC, review_id DESC) = 1)
SELECT text, coalesce(decided.label, stored.label) AS label,
       if(msg_id IS NULL, {CORPUS_LANGUAGE}, stored.language) AS language, review_id,
       CASE WHEN msg_id IS NULL THEN 'added' WHEN review_id IS NULL THEN 'kept'
            WHEN decided.label = stored.label THEN 'confirmed' ELSE 'relabelled' END AS outcome
FROM stored FULL JOIN decided USING (text)
"""

DEDUP_KEEP_FIRST = """
WITH copies AS (
    SELECT min(msg_id) AS msg_id, count(*) AS n_copies, count(DISTINCT label) > 1 AS labels_disagree
    FROM labelled_sms GROUP BY text)
SELECT msg_id, row_number() OVER (ORDER BY msg_id) - 1 AS row_index, text, label, language, n_copies,
       labels_disagree
FROM labelled_sms JOIN copies USING (msg_id)
"""

CORPUS_PROFILE = f"""
SELECT class_name, language, count(*) AS n_messages
FROM (SELECT if(label = 1, 'Scam', 'Legitimate') AS class_name, coalesce(language, 'unknown') AS language
      FROM ({VALID_LABELLED_ROWS}))
GROUP BY CUBE (class_name, language) HAVING n_messages > 0
"""

LANGUAGE_CLASS_CROSSTAB = """
SELECT language, count(*) AS n_total, count(*) FILTER (label = 1) AS n_scam,
       count(*) FILTER (label = 0) AS n_legitimate,
       (row_number() OVER (ORDER BY count(*) DESC, language))::INT AS size_rank
FROM labelled_sms WHERE language IS NOT NULL GROUP BY language
"""

STRATIFIED_FOLDS = f"""
SELECT msg_id, label, (ntile(5) OVER (PARTITION BY label ORDER BY msg_id))::INT AS fold FROM ({VALID_LABELLED_ROWS})
"""

BALANCED_CLASS_WEIGHTS = f"""
SELECT msg_id, label, count(*) OVER (PARTITION BY label) AS class_rows,
       count(*) OVER () / (count(DISTINCT label) OVER () * class_rows) AS weight
FROM ({VALID_LABELLED_ROWS})
"""
