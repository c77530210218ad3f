"""DuckDB SQL equivalents of the streaming jobs' output after all available input has been processed."""

from talekin.queries.common_sql import (
    ALL_RECORDS,
    AS_LOADED,
    LOADED,
    NEW_WORKS,
    RAW,
    STORED_MODEL,
    TEXTS,
    UPSERTED_VECTORS,
    concat_tags,
    select_top_n,
)

INCREMENTAL_REFRESH_WITHOUT_IDS = f"""
WITH {ALL_RECORDS}, {LOADED}, {AS_LOADED}, {TEXTS}
SELECT w.* EXCLUDE (change), {concat_tags("w", "loaded_links")} AS tags, change,
       CASE WHEN change <> 'kept' THEN text END AS embedded_text
FROM loaded_works w JOIN texts USING (work_id)"""

STREAM_VECTOR_UPSERTS = UPSERTED_VECTORS

STREAM_LANDING_COUNTS = f"""
WITH {RAW}
SELECT CAST(make_timestamp(epoch_us(last_modified)) AS DATE) AS write_date, count(*) AS writes,
       count(reason) AS rejected, count(DISTINCT work_id) FILTER (reason IS NULL) AS work_count
FROM parsed GROUP BY write_date"""

STREAM_KUDOS_GAIN = f"""
WITH {RAW},
observations AS (
    SELECT work_id, last_modified, max(kudos) AS kudos FROM valid_writes WHERE kudos IS NOT NULL GROUP BY ALL
)
SELECT work_id, min(last_modified) AS first_at, max(last_modified) AS last_at,
       arg_min(kudos, last_modified) AS first_kudos, arg_max(kudos, last_modified) AS last_kudos,
       (CAST(last_kudos AS BIGINT) - first_kudos) / ((epoch_us(last_at) - epoch_us(first_at)) / 86400e6) AS gain_per_day
FROM observations GROUP BY work_id HAVING count(*) > 1"""

STREAM_NEW_WORK_MATCHES = f"""
WITH {STORED_MODEL}, {RAW},
arrivals AS (WITH {NEW_WORKS} SELECT * FROM unit_features),
seeds AS (SELECT work_id FROM works SEMI JOIN shelf_works USING (work_id)),
products AS (
    SELECT s.work_id AS seed_id, w.work_id, sum(s.weight * w.weight) AS product
    FROM (FROM unit_features SEMI JOIN seeds USING (work_id)) s JOIN arrivals w USING (block, term) GROUP BY ALL
),
scores AS (
    SELECT seed_id, work_id, coalesce(product, 0) AS similarity
    FROM (SELECT work_id, unnest((SELECT list(work_id) FROM seeds)) AS seed_id
          FROM latest ANTI JOIN works USING (work_id))
    LEFT JOIN products USING (seed_id, work_id)
)
SELECT seed_id, rank, work_id, similarity FROM ({select_top_n("scores")})"""
