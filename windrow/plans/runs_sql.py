"""DuckDB SQL reference queries for `windrow.plans.runs`."""

from windrow.plans.inputs_sql import (
    argmax,
    class_metrics_ctes,
    is_finite,
    mean_squared_error,
)

SCORED_LOG = f"""WITH
entries AS (
    SELECT *, coalesce(len(prediction) = len(e.label) AND len(e.label) > 0
                       AND {is_finite("prediction")} AND {is_finite("e.label")}, false) AS usable
    FROM (SELECT DISTINCT * FROM prediction_logs) e),
graded AS (
    SELECT *, {argmax("prediction")} AS predicted, {argmax("entries.label")} AS actual,
           {mean_squared_error("prediction", "entries.label")} AS loss
    FROM entries WHERE usable),
validation AS (SELECT * FROM graded WHERE split = 'validation'),
losses AS (
    SELECT e.run_id, e.epoch, e.split, count(loss) AS n, count(*) - count(loss) AS n_skipped,
           avg(loss) AS loss
    FROM entries e LEFT JOIN graded USING (log_id) GROUP BY ALL),
{class_metrics_ctes("validation", "run_id, epoch")}"""

ARGMAX_CLASSES = f"{SCORED_LOG} SELECT log_id, predicted, actual FROM graded"

MSE_LOSS = f"{SCORED_LOG} SELECT * FROM losses"

CONFUSION_MATRIX = f"""{SCORED_LOG}
SELECT run_id, epoch, actual, predicted, count(*) AS n FROM validation GROUP BY ALL"""

PER_CLASS_METRICS = f"{SCORED_LOG} SELECT * EXCLUDE (total_loss) FROM per_class"

CLASSIFICATION_METRICS = f"{SCORED_LOG} SELECT * EXCLUDE (loss) FROM metrics"

BEST_EPOCH = f"""{SCORED_LOG},
marked AS (
    SELECT *, loss - min(loss) OVER (PARTITION BY run_id) <= 1e-12 AS lowest
    FROM losses WHERE split = 'validation' AND loss IS NOT NULL)
SELECT run_id, count(*)::INT AS n_epochs, min(epoch) FILTER (lowest) AS best_epoch,
       first(loss ORDER BY epoch) FILTER (lowest) AS best_loss,
       max(epoch) AS last_epoch, last(loss ORDER BY epoch) AS last_loss,
       first(loss ORDER BY epoch) AS first_loss, best_epoch > min(epoch) AS improved
FROM marked GROUP BY run_id"""

COLLAPSED_RUNS = f"""{SCORED_LOG},
components AS (
    SELECT run_id, epoch, width, count(*) AS n, var_pop(p) AS of_predictions,
           var_pop(l) AS of_labels
    FROM (SELECT run_id, epoch, len(prediction)::INT AS width, unnest(prediction) AS p,
                 unnest("label") AS l, generate_subscripts(prediction, 1) AS j FROM graded)
    GROUP BY run_id, epoch, width, j)
SELECT run_id, epoch, width, n, avg(of_predictions) AS prediction_variance,
       avg(of_labels) AS label_variance,
       label_variance > 1e-12 AND prediction_variance < label_variance / 100 AS collapsed
FROM components GROUP BY run_id, epoch, width, n"""

PREDICTION_CHURN = f"""{SCORED_LOG},
latest AS (
    SELECT * FROM validation WHERE example_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch, example_id ORDER BY log_id DESC) = 1)
SELECT b.run_id, b.epoch, count(*) AS n_pairs,
       count(*) FILTER (a.predicted <> b.predicted) AS n_changed,
       count(*) FILTER (a.predicted <> a.actual AND b.predicted = b.actual) AS n_gained,
       count(*) FILTER (a.predicted = a.actual AND b.predicted <> b.actual) AS n_lost
FROM latest a JOIN latest b
    ON a.run_id = b.run_id AND a.example_id = b.example_id AND a.epoch = b.epoch - 1
GROUP BY ALL"""

EPOCH_HISTORY = f"""{SCORED_LOG},
by_split AS (
    SELECT run_id, epoch, avg(loss) FILTER (split = 'train') AS train_loss,
           avg(loss) FILTER (split = 'validation') AS validation_loss
    FROM graded WHERE split IN ('train', 'validation') GROUP BY ALL)
SELECT * EXCLUDE (n, loss) FROM by_split LEFT JOIN metrics USING (run_id, epoch)"""

WORKER_COMPONENTS = f"""WITH
counted AS (
    SELECT * FROM (SELECT DISTINCT * FROM worker_params)
    WHERE n_rows > 0 AND len(vals) > 0 AND {is_finite("vals")}
    QUALIFY len(vals) = max(len(vals)) OVER (PARTITION BY run_id, round_no, tensor, row_idx)),
components AS (
    SELECT *, count(*) OVER place AS n_workers, (sum(n_rows) OVER place)::BIGINT AS total_rows,
           sum(x * n_rows) OVER place / sum(n_rows) OVER place AS mean
    FROM (SELECT * EXCLUDE (vals), generate_subscripts(vals, 1) AS j, unnest(vals) AS x
          FROM counted)
    WINDOW place AS (PARTITION BY run_id, round_no, tensor, row_idx, j))"""

AVERAGE_PARAMETERS = f"""{WORKER_COMPONENTS}
SELECT run_id, round_no, tensor, row_idx, n_workers, total_rows, list(mean ORDER BY j) AS vals
FROM (SELECT DISTINCT ON (run_id, round_no, tensor, row_idx, j) * FROM components)
GROUP BY ALL"""

WORKER_DIVERGENCE = f"""{WORKER_COMPONENTS}
SELECT run_id, round_no, worker_id, count(*) AS n_values,
       sqrt(avg((x - mean) ^ 2)) AS rms_gap, max(abs(x - mean)) AS max_gap
FROM components GROUP BY ALL"""
