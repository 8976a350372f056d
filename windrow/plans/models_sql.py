"""DuckDB SQL reference queries for `windrow.plans.models`."""

from windrow.plans.inputs_sql import (
    ALL_MODELS,
    PREDICTIONS,
    TYPED,
    TYPED_WITH_LATEST_MODEL,
    class_metrics_ctes,
)

_LOSS_AND_ACCURACY = """count(*) AS n_examples, avg(loss) AS loss,
    avg((predicted = actual)::INT) AS accuracy"""

PREDICT = f"""{TYPED_WITH_LATEST_MODEL}
SELECT seq_id, "start", prediction, predicted, actual, loss FROM predictions"""

LOSS_BY_TOKEN = f"""{TYPED_WITH_LATEST_MODEL}
SELECT token_id, known, {_LOSS_AND_ACCURACY} FROM predictions GROUP BY ALL"""

LOSS_BY_WINDOW_FILL = f"""{TYPED_WITH_LATEST_MODEL}
SELECT window_length, n_unknown, {_LOSS_AND_ACCURACY} FROM predictions GROUP BY ALL"""

WORST_EXAMPLES = f"""{TYPED_WITH_LATEST_MODEL}
SELECT shard, row_number() OVER (
           PARTITION BY shard ORDER BY round(loss, 9) DESC, seq_id, "start")::INT AS loss_rank,
       seq_id, "start", predictions.tokens, loss
FROM predictions JOIN corpus USING (seq_id) QUALIFY loss_rank <= 20"""

COMPARE_SAVED_MODELS = f"""{TYPED}, {ALL_MODELS}, {PREDICTIONS},
{class_metrics_ctes("predictions", "model_id")}
SELECT * RENAME (n AS n_examples),
       row_number() OVER (ORDER BY round(loss, 9), model_id)::INT AS loss_rank
FROM metrics"""

HIDDEN_UNIT_ACTIVITY = f"""{TYPED}, {ALL_MODELS}, {PREDICTIONS}
SELECT model_id, unit, count(*) FILTER (a > 0) AS n_active, n_active / count(*) AS active_share,
       avg(a) AS mean_activation, max(a) AS max_activation, n_active = 0 AS dead
FROM (SELECT model_id, (generate_subscripts(activations, 1) - 1)::INT AS unit,
             unnest(activations) AS a FROM activated)
GROUP BY model_id, unit"""

TENSOR_CHECKSUMS = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY model_id, tensor ORDER BY row_idx, j) AS place
    FROM (SELECT model_id, tensor, row_idx, adam_step, generate_subscripts(vals, 1) AS j,
                 unnest(vals) AS w, unnest(adam_m) AS m, unnest(adam_v) AS v FROM model_params))
SELECT model_id, tensor, count(DISTINCT row_idx)::INT AS n_rows, max(j)::INT AS n_cols, adam_step,
       sum(w * place) AS vals_check, sum(m * place) AS m_check, sum(v * place) AS v_check
FROM numbered GROUP BY ALL"""
