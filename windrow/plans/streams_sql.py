"""DuckDB SQL reference queries for the final results of `windrow.plans.streams`.

The lookup and parameter averaging queries are defined alongside their batch equivalents.
"""

from windrow.plans.inputs_sql import CHECKSUMS, TEXT, TYPED, TYPED_WITH_LATEST_MODEL
from windrow.plans.runs_sql import SCORED_LOG

LINE_EXAMPLES = f"""{TEXT}
SELECT shard, line_no, "start", {CHECKSUMS}, "label" FROM examples JOIN corpus USING (seq_id)"""

SEQUENCE_SCORES = f"""{TYPED_WITH_LATEST_MODEL}
SELECT seq_id, count(loss) AS n_examples, count(*) FILTER (predicted = actual) AS n_correct,
       avg(loss) AS loss, max(loss) AS max_loss
FROM corpus LEFT JOIN predictions USING (seq_id) GROUP BY seq_id"""

HOURLY_UNKNOWN_RATE = f"""{TYPED}
SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start,
       count(DISTINCT seq_id) AS n_sequences, count(pos) AS n_tokens,
       count(*) FILTER (NOT known) AS n_unknown, n_unknown / nullif(n_tokens, 0) AS unknown_rate
FROM corpus LEFT JOIN embedded USING (seq_id) GROUP BY hour_start"""

EPOCH_METRICS = f"{SCORED_LOG} SELECT * RENAME (loss AS validation_loss) FROM metrics"
