"""DuckDB SQL equivalents of the intake queries."""

from talekin.queries.common_sql import CATALOG, FRESH_RECORDS, INTAKE

SHAPE_RECORD = f"WITH {CATALOG} SELECT * FROM shaped"

SEARCH_PAGE = f"""
WITH {CATALOG}
SELECT rank, work_id, title, language, kudos, total_results FROM results WHERE rank BETWEEN 21 AND 40"""

PREVIEW_WORKS = f"""
WITH {CATALOG} SELECT rank, shaped.*, total_results FROM results JOIN shaped USING (work_id) WHERE rank <= 20"""

REFRESH_CANDIDATES = f"WITH {INTAKE} SELECT * FROM candidates"

CAPPED_INTAKE = f"WITH {INTAKE} SELECT * FROM intake"

LAND_CATALOG = f"""
WITH {INTAKE}
SELECT 'works/' || work_id || '.json' AS object_key, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS last_modified, *
FROM shaped SEMI JOIN intake USING (work_id)"""

RUN_COUNTS = f"""
WITH {INTAKE}, {FRESH_RECORDS},
to_load AS (
    SELECT work_id IN (SELECT work_id FROM works) AS known
    FROM (SELECT work_id FROM intake UNION SELECT work_id FROM incoming)
)
SELECT (SELECT count(*) FROM results) AS matches,
       (SELECT count(*) FROM candidates) AS candidates,
       (SELECT count(*) FROM intake) AS landed,
       (SELECT count(reason) FROM parsed) AS rejected,
       count(*) AS loaded,
       count(*) FILTER (NOT known) AS inserted,
       count(*) FILTER (known) AS updated,
       count(*) FILTER (NOT known) + (SELECT count(*) FROM works) AS embedded
FROM to_load"""
