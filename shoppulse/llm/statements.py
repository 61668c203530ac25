"""Reference DuckDB SQL for some corpus queries, written for clarity and testing, not speed."""

UNIGRAM_BASELINE_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, train_tokens
"""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\pZ]+') AS words
    FROM documents
),
shingles AS (
    SELECT doc_id, unnest([hash(words[n:n + 4]) FOR n IN range(1, greatest(len(words) - 3, 2))])
           AS shingle
    FROM split
),
weighted AS (
    SELECT doc_id, shingle, count(*) AS weight, sum(count(*)) OVER (PARTITION BY doc_id) AS total
    FROM shingles GROUP BY doc_id, shingle
),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other, sum(least(a.weight, b.weight)) AS common
    FROM weighted a JOIN weighted b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.total, b.total
    HAVING common / (a.total + b.total - common) >= 0.8
),
reached AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, min(other) AS class_id, count(*) AS class_size FROM reached GROUP BY doc_id
"""

# Joining on 4-grams is safe: a 13-word window with two substitutions still has an intact 4-gram.
CONTAMINATED_DOCUMENTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
runs AS (
    SELECT is_item, id, unnest(range(1, len(words) - 2)) AS place,
           unnest([words[n:n + 3] FOR n IN range(1, len(words) - 2)]) AS run
    FROM texts
),
alignments AS (
    SELECT DISTINCT doc.id AS doc_id, item.id AS item_id, doc.place - item.place AS shift
    FROM runs doc JOIN runs item USING (run) WHERE item.is_item AND NOT doc.is_item
),
windows AS (
    SELECT doc_id, item_id, shift, doc.words AS ours, item.words AS theirs,
           least(len(theirs), 13) AS size, unnest(range(1, len(theirs) - size + 2)) AS start
    FROM alignments
    JOIN texts doc ON doc.id = doc_id AND NOT doc.is_item
    JOIN texts item ON item.id = item_id AND item.is_item
),
leaks AS (
    SELECT DISTINCT doc_id, item_id FROM windows
    WHERE size >= 7 AND start + shift BETWEEN 1 AND len(ours) - size + 1
      AND len([n FOR n IN range(start, start + size) IF ours[n + shift] != theirs[n]])
          <= if(size = 13, 2, 0)
)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""
