"""DuckDB SQL equivalents of the vector table queries, excluding encoder output."""

from talekin.queries.common_sql import (
    AS_LOADED,
    AS_STORED,
    FRESH_RECORDS,
    LOADED,
    PAYLOAD,
    TEXTS,
    UPSERTED_VECTORS,
)
from talekin.schemas import DISPLAY_COLUMNS

_FIELD_DIFFS = ", ".join(
    f"CASE WHEN w.{name} <> p.{name} THEN '{name}' END" for name in DISPLAY_COLUMNS
)
_STALE_FIELDS = f"concat_ws(',', {_FIELD_DIFFS})"

EMBED_CORPUS_WITHOUT_VECTORS = f"""
WITH {AS_STORED}, {TEXTS}
SELECT work_id, text, {PAYLOAD} FROM works JOIN texts USING (work_id)
UNION ALL
SELECT work_id, NULL, {PAYLOAD} FROM work_vectors ANTI JOIN works USING (work_id)"""

EMBED_CHANGED_WORKS = f"""
WITH {FRESH_RECORDS}, {LOADED},
earlier AS (WITH {AS_STORED}, {TEXTS} SELECT work_id, text AS earlier_text FROM texts),
later AS (WITH {AS_LOADED}, {TEXTS} SELECT * FROM texts)
SELECT work_id,
       CASE WHEN p.work_id IS NULL THEN 'add' WHEN text IS DISTINCT FROM earlier_text THEN 'encode'
            WHEN {_STALE_FIELDS} <> '' THEN 'payload' ELSE 'none' END AS action,
       text
FROM later JOIN (SELECT work_id, {PAYLOAD} FROM loaded_works) w USING (work_id)
LEFT JOIN earlier USING (work_id) LEFT JOIN work_vectors p USING (work_id)"""

UPSERT_VECTORS = UPSERTED_VECTORS

VECTOR_SYNC_AUDIT = f"""
SELECT work_id, 'no_point' AS problem, '' AS stale_fields FROM works ANTI JOIN work_vectors USING (work_id)
UNION ALL
SELECT work_id, 'no_work', '' FROM work_vectors ANTI JOIN works USING (work_id)
UNION ALL
SELECT work_id, 'zero_vector', '' FROM work_vectors WHERE len([x FOR x IN vector IF x <> 0]) = 0
UNION ALL
SELECT work_id, 'stale_payload', {_STALE_FIELDS} AS stale
FROM (SELECT work_id, {PAYLOAD} FROM works) w JOIN work_vectors p USING (work_id) WHERE stale <> ''"""
