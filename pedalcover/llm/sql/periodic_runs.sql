-- Every pair of equal words lies on a diagonal, and an unbroken stretch of a diagonal spans a periodic run.
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), matches AS (
    SELECT doc_id, one.place, other.place - one.place AS lag,
           one.place - row_number() OVER (PARTITION BY doc_id, other.place - one.place ORDER BY one.place) AS stretch
    FROM placed AS one JOIN placed AS other USING (doc_id, word)
    WHERE other.place > one.place AND 4 * (other.place - one.place) <= one.n
), stretches AS (
    SELECT doc_id, min(place) AS start, count(*) + lag AS length, lag FROM matches GROUP BY doc_id, lag, stretch
), runs AS (
    SELECT doc_id, start, length, min(lag) AS period FROM stretches WHERE length >= greatest(6, 4 * lag) GROUP BY ALL
), listed AS (
    SELECT doc_id, count(*) AS n_runs,
           first({'start': start, 'length': length, 'period': period} ORDER BY length DESC, start, period) AS longest,
           string_agg(concat_ws(',', start, length, period) || chr(10), '' ORDER BY start, period) AS lines
    FROM runs GROUP BY doc_id
), dropped AS (
    SELECT doc_id, unnest(range(start + period, start + length)) AS place FROM runs
), kept AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS words
    FROM placed ANTI JOIN dropped USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_runs, 0) AS n_runs, longest.start, longest.length, longest.period,
       1000 * longest.length // longest.period AS exponent_milli,
       sha256(coalesce(lines, '')) AS runs_sha256, sha256(coalesce(words, '')) AS collapsed_sha256
FROM documents LEFT JOIN listed USING (doc_id) LEFT JOIN kept USING (doc_id)
