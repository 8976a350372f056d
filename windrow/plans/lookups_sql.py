"""DuckDB SQL reference queries for `windrow.plans.lookups`."""

from windrow.plans.inputs_sql import VALID_VECTOR_CONDITION, TYPED
from windrow.sources.tables import DIM

DEDUPE_LOOKUP = f"{TYPED} SELECT * FROM by_token"

JOIN_BY_POSITION = f"{TYPED} SELECT * FROM matched"

POSITION_LOOKUP = f"{TYPED} SELECT * FROM by_position"

LOOKUP_MODE_COMPARISON = f"""{TYPED}
SELECT CASE WHEN p.embedding IS NULL AND t.embedding IS NULL THEN 'neither'
            WHEN p.embedding IS NULL THEN 'token_only'
            WHEN t.embedding IS NULL THEN 'position_only'
            WHEN p.embedding = t.embedding THEN 'same' ELSE 'different' END AS status,
       count(DISTINCT token_id) AS n_tokens, count(*) AS n_occurrences,
       count(*) / (SELECT count(token_id) FROM elements) AS "share"
FROM elements LEFT JOIN by_position p USING (token_id) LEFT JOIN by_token t USING (token_id)
WHERE token_id IS NOT NULL GROUP BY status"""

FIT_LENGTH = f"""
SELECT DISTINCT revision_id, coalesce(len(embedding), 0)::INT AS original_length,
       list_transform(range({DIM}),
           lambda j: CASE WHEN j < len(embedding) THEN embedding[j + 1] ELSE 0 END) AS embedding
FROM vector_revisions"""

LATEST_REVISIONS = f"""
SELECT token_id, embedding, revision_id, revised_at FROM vector_revisions WHERE {VALID_VECTOR_CONDITION}
QUALIFY row_number() OVER (
    PARTITION BY token_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1"""

UPSERT_LOOKUP = f"""{TYPED}
SELECT token_id, coalesce(newest.embedding, by_token.embedding) AS embedding, revision_id,
       CASE WHEN revision_id IS NULL THEN 'kept'
            WHEN by_token.embedding IS NULL THEN 'inserted' ELSE 'updated' END AS "action"
FROM by_token FULL JOIN ({LATEST_REVISIONS}) newest USING (token_id)"""
