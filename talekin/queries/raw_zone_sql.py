"""DuckDB SQL equivalents of the raw zone queries."""

from talekin.queries.common_sql import IS_FRESH, RAW, RECORD_COLUMNS
from talekin.schemas import WORK_VALUE_COLUMNS

RAW_MANIFEST = rf"""
SELECT *, {IS_FRESH} AS fresh FROM (
    SELECT object_key, TRY_CAST(regexp_extract(object_key, '^works/([0-9]{{1,18}})\.json$', 1) AS BIGINT) AS work_id,
           max(last_modified) AS last_modified, count(DISTINCT last_modified) AS write_times
    FROM raw_objects WHERE starts_with(object_key, 'works/') GROUP BY object_key)"""

RAW_JSON_SCAN = f"WITH {RAW} SELECT * EXCLUDE (body) FROM valid_writes"

REJECTED_RECORDS = f"WITH {RAW} SELECT object_key, last_modified, body, reason FROM parsed WHERE reason IS NOT NULL"

LATEST_PER_WORK = f"WITH {RAW} SELECT {RECORD_COLUMNS}, last_modified FROM latest"

RAW_LOOKUP = f"""
WITH {RAW}
SELECT {RECORD_COLUMNS}, last_modified, last_modified IS NOT NULL AS found
FROM (SELECT DISTINCT work_id FROM work_requests WHERE work_id IS NOT NULL) LEFT JOIN latest USING (work_id)"""

UNLOADED_RECORDS = f"""
WITH {RAW}
SELECT work_id, last_modified, CASE WHEN id IS NULL THEN 'missing' ELSE 'differs' END AS problem
FROM latest LEFT JOIN works USING (work_id)
WHERE NOT {IS_FRESH}
  AND (id IS NULL OR {" OR ".join(f"latest.{name} IS DISTINCT FROM works.{name}" for name in WORK_VALUE_COLUMNS)})"""

WORK_HISTORY = f"""
WITH {RAW},
timeline AS (
    SELECT work_id, last_modified, struct_pack(title, summary, tags, rating, words, num_chapters, complete) AS content
    FROM valid_writes QUALIFY row_number() OVER (PARTITION BY work_id, last_modified ORDER BY body DESC) = 1
),
starts AS (
    SELECT * FROM timeline
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY work_id ORDER BY last_modified)
)
SELECT work_id, CAST(row_number() OVER in_time AS INTEGER) AS version, last_modified AS valid_from,
       lead(last_modified) OVER in_time AS valid_to, content.*
FROM starts WINDOW in_time AS (PARTITION BY work_id ORDER BY last_modified)"""

COMPACT_RAW_ZONE = f"""
WITH {RAW}
SELECT work_id, object_key, last_modified, CAST(make_timestamp(epoch_us(last_modified)) AS DATE) AS write_date,
       body, superseded
FROM latest JOIN (SELECT work_id, count(*) - 1 AS superseded FROM valid_writes GROUP BY 1) USING (work_id)"""
