-- The groups of near copies in DuckDB SQL, by comparing every two documents that share a shingle.
WITH RECURSIVE
texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
  FROM documents
),
sets AS (
  SELECT doc_id, list_distinct(list_transform(
    list_zip(words, words[2:], words[3:])[:greatest(len(words) - 2, 1)],
    lambda run: concat_ws(' ', run[1], run[2], run[3]))) AS shingles
  FROM texts
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
  SELECT a.doc_id AS one, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reachable AS (
  SELECT doc_id, doc_id AS reached FROM documents
  UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, component_id = doc_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
