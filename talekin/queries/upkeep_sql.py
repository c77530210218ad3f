"""DuckDB SQL equivalents of the maintenance queries."""

from talekin.queries.common_sql import (
    AS_STORED,
    FRESH_RECORDS,
    MODEL,
    PAYLOAD,
    RAW,
    TEXTS,
    concat_tags,
)

ERASE_WORKS = rf"""
WITH owned AS (
    SELECT coalesce(
        CASE WHEN json_type(doc, '$.work_id') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(doc, '$.work_id') AS BIGINT) END,
        TRY_CAST(regexp_extract(object_key, '^works/([0-9]{{1,18}})\.json$', 1) AS BIGINT)) AS work_id
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM raw_objects)
),
items AS (FROM works ANTI JOIN takedowns USING (work_id)),
links AS (
    SELECT work_id, tag_id, name FROM work_tags SEMI JOIN items USING (work_id)
    JOIN (SELECT id, name FROM tag_names ANTI JOIN takedowns ON id = tag_id) ON id = tag_id
),
{MODEL},
known AS (
    SELECT work_id, (work_id IN (SELECT work_id FROM takedowns)) IS TRUE AS erased
    FROM (FROM owned UNION SELECT work_id FROM works UNION SELECT work_id FROM work_vectors) WHERE work_id NOTNULL
)
SELECT work_id, erased,
       (SELECT count(*) FROM owned o WHERE o.work_id = k.work_id AND NOT erased) AS raw_rows,
       work_id IN (SELECT work_id FROM items) AS stored,
       (SELECT count(DISTINCT tag_id) FROM links l WHERE l.work_id = k.work_id) AS links,
       work_id IN (SELECT work_id FROM work_vectors) AND NOT erased AS has_point,
       (SELECT count(*) FROM features f WHERE f.work_id = k.work_id) AS features
FROM known k"""

PRUNE_VECTORS = "FROM work_vectors ANTI JOIN takedowns USING (work_id)"

LOAD_AFTER_DELETES_WITHOUT_IDS = f"""
WITH {FRESH_RECORDS},
left_works AS (SELECT work_id FROM works ANTI JOIN takedowns USING (work_id)),
left_links AS (
    SELECT work_id, name FROM work_tags SEMI JOIN left_works USING (work_id)
    JOIN (SELECT id, name FROM tag_names ANTI JOIN takedowns ON id = tag_id) ON id = tag_id
),
links AS (FROM incoming_names UNION FROM left_links ANTI JOIN incoming_names USING (work_id)),
entries AS (
    SELECT 'works' AS table_name, CAST(work_id AS VARCHAR) AS entry, work_id IN (FROM left_works) AS survived,
           (SELECT min(id) FROM works w WHERE w.work_id = e.work_id) AS old_id,
           (SELECT count(*) FROM links l WHERE l.work_id = e.work_id) AS links
    FROM (FROM left_works UNION SELECT work_id FROM incoming) e
    UNION ALL
    SELECT 'tag_names', name, name IN (SELECT name FROM left_links),
           (SELECT min(id) FROM tag_names t WHERE t.name = e.name), (SELECT count(*) FROM links l WHERE l.name = e.name)
    FROM (SELECT name FROM left_links UNION SELECT name FROM incoming_names) e
)
SELECT table_name, entry, old_id,
       CASE WHEN survived THEN 'kept' WHEN old_id IS NULL THEN 'new' ELSE 'returned' END AS state, links
FROM entries"""

SWITCH_ENCODER_WITHOUT_VECTORS = f"""
WITH {AS_STORED}, {TEXTS},
known AS (
    SELECT work_id, work_id IN (SELECT work_id FROM work_vectors) AS had_point
    FROM (SELECT work_id FROM works UNION SELECT work_id FROM work_vectors UNION SELECT work_id FROM vector_updates)
    WHERE work_id NOTNULL
)
SELECT work_id,
       CASE WHEN encoder NOTNULL AND had_point THEN 'reencoded' WHEN encoder NOTNULL THEN 'added'
            WHEN had_point THEN 'dropped' ELSE 'absent' END AS change,
       p.* EXCLUDE (work_id),
       (SELECT count(DISTINCT update_id) FROM vector_updates u WHERE u.work_id = k.work_id) AS refused
FROM known k
LEFT JOIN (SELECT work_id, 'next' AS encoder, text, {PAYLOAD} FROM works JOIN texts USING (work_id)) p
     USING (work_id)"""

SERVE_BY_ID = f"""
WITH {RAW},
names AS (SELECT DISTINCT work_id, name FROM work_tags JOIN tag_names ON id = tag_id)
SELECT work_id,
       CASE WHEN vector NOTNULL THEN 'embedded' WHEN stored.tags NOTNULL THEN 'loaded'
            WHEN body NOTNULL THEN 'landed' ELSE 'unknown' END AS stage,
       last_modified, body, stored.title, stored.tags, vector
FROM (SELECT DISTINCT work_id FROM work_requests WHERE work_id NOTNULL)
LEFT JOIN latest USING (work_id)
LEFT JOIN (SELECT work_id, title, {concat_tags("works", "names")} AS tags FROM works) stored USING (work_id)
LEFT JOIN work_vectors USING (work_id)"""
