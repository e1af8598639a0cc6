WITH labelled AS MATERIALIZED (
    SELECT row_id, unnest(labels) AS label
    FROM (SELECT row_number() OVER () AS row_id, labels FROM $labelled_anomalies)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS label_rows FROM labelled
)
SELECT
    a.label AS label_a,
    b.label AS label_b,
    count(*) AS both_count,
    a.label_rows AS a_count,
    b.label_rows AS b_count,
    both_count / (a_count + b_count - both_count) AS jaccard
FROM counted AS a JOIN counted AS b ON a.row_id = b.row_id AND a.label < b.label
GROUP BY 1, 2, 4, 5
