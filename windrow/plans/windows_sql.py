"""DuckDB SQL reference queries for `windrow.plans.windows`."""

from windrow.plans.inputs_sql import TYPED

EXPLODE_TOKENS = f"{TYPED} SELECT * FROM elements"

GLOBAL_POSITIONS = f"{TYPED} SELECT * FROM numbered"

LOOKUP_EMBEDDINGS = f"{TYPED} SELECT * FROM embedded"

POSITIONAL_ENCODING = f"""{TYPED}
SELECT seq_id, pos, "encoding" FROM elements JOIN encodings USING (pos)"""

SLIDING_WINDOWS = f'{TYPED} SELECT seq_id, "start", tokens FROM examples'

WINDOW_SLOTS = f'{TYPED} SELECT seq_id, "start", slot, token_id FROM slots'

ADD_POSITIONAL = f'{TYPED} SELECT seq_id, "start", slot, vector FROM slots'

CONCAT_VECTORS = f"""{TYPED}
SELECT seq_id, "start", flatten(list(embedding ORDER BY slot)) AS features
FROM slots GROUP BY ALL"""

WINDOW_LABELS = f'{TYPED} SELECT seq_id, "start", token_id, "label" FROM examples'

BUILD_EXAMPLES = f'{TYPED} SELECT seq_id, "start", features, "label" FROM examples'
