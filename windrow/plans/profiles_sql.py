"""DuckDB SQL reference queries for `windrow.plans.profiles`."""

from windrow.plans.inputs_sql import (
    PARSED_LINES,
    TYPED,
    argmax,
    class_metrics_ctes,
    mean_squared_error,
)
from windrow.sources.tables import DIM

VALIDATE_INPUT_LINES = rf"""WITH {PARSED_LINES},
checked AS (
    SELECT 'tokens' AS source, shard, line_no, line,
           CASE WHEN NOT ok THEN 'malformed' END AS fault
    FROM parsed_tokens
    UNION ALL
    SELECT 'embeddings', '', line_no, line,
           CASE WHEN NOT ok THEN 'malformed'
                WHEN len(embedding) <> (SELECT dim FROM common_width) THEN 'wrong_width'
                WHEN count(*) OVER (PARTITION BY ok, token_id, len(embedding)) > 1
                THEN 'repeated_id' END
    FROM parsed_embeddings)
SELECT source, shard, line_no,
       CASE WHEN regexp_matches(line, '[^\x00-\x20]') THEN fault ELSE 'blank' END AS reason, line
FROM checked WHERE fault IS NOT NULL"""

VECTOR_SHAPE = f"""WITH {PARSED_LINES},
lengths AS (
    SELECT 'token_vectors' AS source, len(embedding)::INT AS dim FROM token_vectors
    UNION ALL SELECT 'vector_revisions', len(embedding)::INT FROM vector_revisions
    UNION ALL SELECT 'embedding_lines', len(embedding)::INT FROM parsed_embeddings WHERE ok),
commonest AS (
    SELECT source, first(dim ORDER BY n DESC, dim) AS common_dim
    FROM (SELECT source, dim, count(*) AS n FROM lengths WHERE dim IS NOT NULL GROUP BY ALL)
    GROUP BY source)
SELECT source, count(lengths.source) AS n_rows, count(lengths.source) - count(dim) AS n_null,
       min(dim) AS min_dim, max(dim) AS max_dim, common_dim,
       count(*) FILTER (dim <> common_dim) AS n_ragged
FROM (SELECT unnest(['token_vectors', 'vector_revisions', 'embedding_lines']) AS source)
LEFT JOIN lengths USING (source) LEFT JOIN commonest USING (source)
GROUP BY source, common_dim"""

EXACT_VOCABULARY_SIZE = f"""WITH {PARSED_LINES}
SELECT shard, count(*) AS n_tokens, count(DISTINCT token_id) AS n_distinct
FROM (SELECT shard, unnest(tokens) AS token_id FROM parsed_tokens WHERE ok)
GROUP BY ROLLUP (shard) HAVING count(*) > 0"""

LOOKUP_COVERAGE = f"""{TYPED},
of_tokens AS (SELECT seq_id, count(*) AS n, count_if(NOT known) AS k FROM embedded GROUP BY ALL),
of_windows AS (SELECT seq_id, count(*) AS n, count_if(NOT known) AS k FROM examples GROUP BY ALL)
SELECT shard, count(*) AS n_sequences, count(*) FILTER (t.n IS NULL) AS n_empty,
       count(*) FILTER (t.n < 10) AS n_short,
       coalesce(sum(t.n), 0)::BIGINT AS n_tokens, coalesce(sum(t.k), 0)::BIGINT AS n_unknown,
       coalesce(sum(w.n), 0)::BIGINT AS n_windows, coalesce(sum(w.k), 0)::BIGINT AS n_unknown_labels
FROM corpus LEFT JOIN of_tokens t USING (seq_id) LEFT JOIN of_windows w USING (seq_id)
GROUP BY shard"""

UNKNOWN_TOKENS = f"""{TYPED}
SELECT token_id, count(*) AS n_occurrences, count(DISTINCT seq_id) AS n_sequences,
       CASE WHEN token_id IN (SELECT token_id FROM token_vectors) THEN 'unsound'
            ELSE 'absent' END AS reason
FROM embedded WHERE token_id IS NOT NULL AND NOT known GROUP BY token_id"""

FEATURE_MOMENTS = f"""{TYPED}
SELECT feature_idx, count(*) AS n_examples, avg(x) AS mean, stddev_pop(x) AS stddev,
       min(x) AS min_value, max(x) AS max_value
FROM (SELECT (generate_subscripts(features, 1) - 1)::INT AS feature_idx, unnest(features) AS x
      FROM examples)
GROUP BY feature_idx"""

LABEL_CLASS_BALANCE = f"""{TYPED}
SELECT class_id::INT AS class_id, count(seq_id) AS n_examples,
       count(*) FILTER (NOT known) AS n_unknown,
       count(seq_id) / nullif((SELECT count(*) FROM starts), 0) AS "share"
FROM range({DIM}) classes(class_id) LEFT JOIN examples ON class_id = {argmax("examples.label")}
GROUP BY class_id"""

MEAN_LABEL_BASELINE = f"""{TYPED},
component_means AS (
    SELECT j, avg(x) AS mean
    FROM (SELECT generate_subscripts("label", 1) AS j, unnest("label") AS x FROM examples)
    GROUP BY j),
graded AS (
    SELECT {argmax("prediction")} AS predicted, {argmax("target")} AS actual,
           {mean_squared_error("prediction", "target")} AS loss, predicted AS always_predicted
    FROM (SELECT "label" AS target,
                 (SELECT list(mean ORDER BY j) FROM component_means) AS prediction FROM examples)),
{class_metrics_ctes("graded", "always_predicted")}
SELECT n AS n_examples, always_predicted AS predicted, * EXCLUDE (n, always_predicted)
FROM metrics"""
