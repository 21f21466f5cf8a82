-- The words of each document that lie in a run of 10 from a benchmark item, or in a whole shorter item.
WITH split AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT *, false AS is_item FROM documents UNION ALL BY NAME SELECT *, true AS is_item FROM benchmark)
), ahead AS (
    SELECT doc_id, item_id, is_item, len(words) AS n_words, generate_subscripts(words, 1) AS place,
           unnest([words[place:place + 9] FOR place IN range(1, len(words) + 1)]) AS phrase
    FROM split
), windows AS (
    SELECT item_id, phrase FROM ahead WHERE is_item AND len(phrase) = least(n_words, 10)
), hits AS (
    SELECT d.doc_id, CAST(w.item_id AS VARCHAR) AS item, unnest(range(d.place, d.place + len(w.phrase))) AS place
    FROM ahead d JOIN windows w ON d.phrase[1] = w.phrase[1] AND d.phrase[1:len(w.phrase)] = w.phrase
    WHERE NOT d.is_item
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
GROUP BY doc_id
