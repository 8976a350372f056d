"""Common table expressions shared by the DuckDB SQL reference queries.

They favor readability over performance and are intended for small datasets.
"""

from windrow.sources.tables import DIM


def is_finite(vector: str) -> str:
    """Return a SQL predicate checking that all vector components are finite and non-null."""
    return f"len(list_filter({vector}, lambda x: isfinite(x))) = len({vector})"


def argmax(vector: str) -> str:
    """Return SQL for the 0-based index of a vector's maximum, taking the first on ties."""
    return f"(list_position({vector}, list_max({vector})) - 1)::INT"


def mean_squared_error(prediction: str, label: str) -> str:
    """Return SQL for the mean squared error between two vectors."""
    return f"list_avg(list_transform(list_zip({prediction}, {label}), lambda p: (p[1] - p[2]) ^ 2))"


def class_metrics_ctes(table: str, group_cols: str) -> str:
    """Build the ``per_class`` and ``metrics`` CTEs over ``table``, grouped by ``group_cols``."""
    return f"""
class_counts AS (
    SELECT {group_cols}, class_id, sum(is_actual)::BIGINT AS n_actual,
           sum(1 - is_actual)::BIGINT AS n_predicted, sum(correct)::BIGINT AS n_correct,
           sum(loss) AS total_loss
    FROM (SELECT {group_cols}, actual AS class_id, 1 AS is_actual,
                 (actual = predicted)::INT AS correct, loss FROM {table}
          UNION ALL SELECT {group_cols}, predicted, 0, 0, 0 FROM {table})
    GROUP BY ALL),
per_class AS (
    SELECT *, n_correct / nullif(n_predicted, 0) AS "precision",
           n_correct / nullif(n_actual, 0) AS recall,
           CASE WHEN least(n_actual, n_predicted) > 0
                THEN 2 * n_correct / (n_actual + n_predicted) END AS f1
    FROM class_counts),
metrics AS (
    SELECT {group_cols}, sum(n_actual)::BIGINT AS n, sum(total_loss) / sum(n_actual) AS loss,
           sum(n_correct) / sum(n_actual) AS accuracy,
           avg("precision") AS "precision", avg(recall) AS recall, avg(f1) AS f1
    FROM per_class GROUP BY ALL)"""


VALID_VECTOR_CONDITION = (
    f"token_id IS NOT NULL AND len(embedding) = {DIM} AND {is_finite('embedding')}"
)

PARSED_LINES = rf"""
token_bodies AS (
    SELECT *, regexp_replace(regexp_replace(
        regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^\[', ''), '\]$', '') AS body
    FROM token_lines),
token_fields AS (
    SELECT *, list_transform(
        CASE WHEN rtrim(body, ',') = '' THEN [] ELSE string_split(rtrim(body, ','), ',') END,
        lambda f: CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN try_cast(f AS INT)::BIGINT END
    ) AS tokens
    FROM token_bodies),
parsed_tokens AS (
    SELECT *, body <> '' AND list_count(tokens) = len(tokens) AS ok FROM token_fields),
embedding_bodies AS (
    SELECT *, split_part(line, chr(9), 1) AS id, split_part(line, chr(9), 2) AS body
    FROM embedding_lines),
embedding_fields AS (
    SELECT *,
        CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN try_cast(id AS INT)::BIGINT END
            AS token_id,
        list_transform(
            CASE WHEN rtrim(body, ',') = '' THEN [] ELSE string_split(rtrim(body, ','), ',') END,
            lambda f: try_cast(regexp_extract(f,
                '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1
            ) AS DOUBLE)) AS embedding
    FROM embedding_bodies),
parsed_embeddings AS (
    SELECT *, token_id IS NOT NULL AND body <> '' AND {is_finite("embedding")} AS ok
    FROM embedding_fields),
common_width AS (
    SELECT len(embedding) AS dim FROM parsed_embeddings WHERE ok
    GROUP BY ALL ORDER BY count(*) DESC, dim LIMIT 1)"""

TYPED_CORPUS = f"""
corpus AS (SELECT * FROM token_seqs),
vectors AS (SELECT * FROM token_vectors WHERE {VALID_VECTOR_CONDITION})"""

TEXT_CORPUS = """
corpus AS (
    SELECT row_number() OVER (ORDER BY shard, line_no) - 1 AS seq_id, shard, line_no, tokens
    FROM parsed_tokens WHERE ok),
vectors AS (
    SELECT token_id, embedding FROM parsed_embeddings
    WHERE ok AND len(embedding) = (SELECT dim FROM width))"""

STANDARD_WIDTH = f"width AS (SELECT {DIM} AS dim)"

LOOKUPS = """
elements AS (
    SELECT seq_id, (generate_subscripts(tokens, 1) - 1)::INT AS pos, unnest(tokens) AS token_id
    FROM corpus),
numbered AS (SELECT *, row_number() OVER (ORDER BY seq_id, pos) - 1 AS global_pos FROM elements),
matched AS (
    SELECT global_pos, numbered.token_id, embedding
    FROM numbered JOIN vectors ON vectors.token_id = global_pos),
by_position AS (
    SELECT token_id, max(global_pos) AS global_pos, count(DISTINCT global_pos) AS n_positions,
           last(embedding ORDER BY global_pos, embedding) AS embedding
    FROM matched WHERE token_id IS NOT NULL GROUP BY token_id),
by_token AS (SELECT token_id, max(embedding) AS embedding FROM vectors GROUP BY token_id)"""

EXAMPLES = """
zeros AS (SELECT list_resize([]::DOUBLE[], dim, 0) AS vector FROM width),
embedded AS (
    SELECT elements.*, embedding IS NOT NULL AS known,
           coalesce(embedding, (SELECT vector FROM zeros)) AS embedding
    FROM elements LEFT JOIN lookup USING (token_id)),
encodings AS (
    SELECT pos, list_transform(range(dim), lambda j:
        CASE WHEN j % 2 = 0 THEN sin(pos / 10000 ^ (2 * j / dim))
             ELSE cos(pos / 10000 ^ (2 * (j - 1) / dim)) END) AS "encoding"
    FROM (SELECT DISTINCT pos, (SELECT dim FROM width) AS dim FROM elements)),
starts AS (
    SELECT seq_id, unnest(range(greatest(len(tokens) - 9, 1)))::INT AS "start",
           least(len(tokens), 10)::INT AS window_length
    FROM corpus WHERE len(tokens) > 0),
slots AS (
    SELECT s.seq_id, "start", slot, token_id, known, embedding,
           list_transform(list_zip(embedding, "encoding"), lambda p: p[1] + p[2]) AS vector
    FROM (SELECT *, unnest(range(window_length))::INT AS slot FROM starts) s
    JOIN embedded e ON e.seq_id = s.seq_id AND e.pos = "start" + slot
    JOIN encodings ON encodings.pos = slot),
examples AS (
    SELECT seq_id, "start", list(token_id ORDER BY slot) AS tokens,
           count(*)::INT AS window_length, count_if(NOT known)::INT AS n_unknown,
           list_resize(flatten(list(vector ORDER BY slot)), 10 * (SELECT dim FROM width), 0)
               AS features,
           last(token_id ORDER BY slot) AS token_id, last(known ORDER BY slot) AS known,
           last(embedding ORDER BY slot) AS "label"
    FROM slots GROUP BY ALL)"""

CHECKSUMS = """list_sum(features) AS feature_sum,
    list_sum(list_transform(features, lambda x, i: x * i)) AS weighted_sum"""

ALL_MODELS = "models AS (SELECT * FROM model_params)"
LATEST_MODEL = """models AS (
    SELECT * FROM model_params WHERE model_id = (SELECT max(model_id) FROM model_params))"""

PREDICTIONS = f"""
weights AS (
    SELECT model_id, tensor, row_idx, (generate_subscripts(vals, 1) - 1)::INT AS unit,
           unnest(vals) AS weight
    FROM models),
neurons AS (
    SELECT model_id, right(tensor, 1) AS layer, unit,
           list(weight ORDER BY row_idx) FILTER (tensor LIKE 'W%') AS incoming,
           sum(weight) FILTER (tensor LIKE 'b%') AS bias
    FROM weights GROUP BY ALL),
networks AS (
    SELECT model_id,
           list(neurons ORDER BY unit) FILTER (layer = '1') AS hidden_layer,
           list(neurons ORDER BY unit) FILTER (layer = '2') AS output_layer
    FROM neurons GROUP BY model_id),
activated AS (
    SELECT e.* EXCLUDE (features), output_layer, list_transform(hidden_layer,
        lambda n: greatest(0, list_dot_product(features, n.incoming) + n.bias)) AS activations
    FROM (SELECT *, unnest((SELECT list(model_id) FROM networks)) AS model_id FROM examples) e
    JOIN networks USING (model_id)),
predictions AS (
    SELECT *, {argmax("prediction")} AS predicted, {argmax('"label"')} AS actual,
           {mean_squared_error("prediction", '"label"')} AS loss
    FROM (SELECT * EXCLUDE (output_layer), list_transform(output_layer,
              lambda n: list_dot_product(activations, n.incoming) + n.bias) AS prediction
          FROM activated))"""

TOKEN_LOOKUP = "lookup AS (SELECT * FROM by_token)"
TYPED = f"WITH {STANDARD_WIDTH}, {TYPED_CORPUS}, {LOOKUPS}, {TOKEN_LOOKUP}, {EXAMPLES}"
TEXT = f"WITH {PARSED_LINES}, {STANDARD_WIDTH}, {TEXT_CORPUS}, {LOOKUPS}, {TOKEN_LOOKUP}, {EXAMPLES}"
TYPED_WITH_LATEST_MODEL = f"{TYPED}, {LATEST_MODEL}, {PREDICTIONS}"
