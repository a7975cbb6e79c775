"""DuckDB reference queries for the text reports expressible in SQL, used to verify them in tests."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = f"""
WITH hashed AS (SELECT doc_id, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS MATERIALIZED (
  SELECT item_id, n, unnest([array_to_string(words[i:i + n - 1], ' ')
                             FOR i IN range(1, len(words) - n + 2)]) AS passage
  FROM items WHERE n > 0),
lengths AS (SELECT doc_id, words, unnest((SELECT list(DISTINCT n) FROM windows)) AS n FROM docs),
stretches AS (
  SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS first_word,
         unnest([array_to_string(words[i:i + n - 1], ' ')
                 FOR i IN range(1, len(words) - n + 2)]) AS passage
  FROM lengths),
hits AS (
  SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + n)) AS word
  FROM stretches JOIN windows USING (passage))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

DEDUPLICATED_LINES = """
WITH lines AS MATERIALIZED (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
  FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
filled AS (
  SELECT doc_id, line_no, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
  FROM lines WHERE content != ''),
windows AS (
  SELECT doc_id, line_no AS first_line, lead(line_no, 2) OVER onward AS last_line,
         [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS passage
  FROM filled WINDOW onward AS (PARTITION BY doc_id ORDER BY line_no)),
later AS (
  SELECT * FROM windows WHERE last_line IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first_line) > 1),
cut AS (
  SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS line_no, true AS is_cut
  FROM later),
rebuilt AS (
  SELECT doc_id, count(*) AS n_lines, count(is_cut) AS n_removed,
         coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_cut IS NULL), '') AS text
  FROM lines LEFT JOIN cut USING (doc_id, line_no) GROUP BY doc_id)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE docs AS (
  SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                                  FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
  FROM docs WHERE len(words) > 0),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
  SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
  FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
  SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)),
reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
