"""DuckDB SQL equivalents of the pipeline stage queries."""

from talekin.queries.common_sql import (
    AS_STORED,
    CATALOG,
    IS_FRESH,
    PAYLOAD,
    RAW,
    STORED_MODEL,
    TEXTS,
    explode_tag_names,
)

RAW_JSON_SINK = f"""
WITH {CATALOG} SELECT 'works/' || work_id || '.json' AS object_key, * EXCLUDE (language) FROM flattened"""

FILTER_LANGUAGE = f"WITH {CATALOG} SELECT work_id, title, kudos FROM shaped"

FILTER_RELATIONSHIP = (
    f"WITH {CATALOG} SELECT work_id, title, language, kudos FROM results"
)

FILTER_FRESH = f"""
SELECT DISTINCT object_key, last_modified, body FROM raw_objects WHERE starts_with(object_key, 'works/') AND {IS_FRESH}"""

PARSE_TAG_LIST = f"WITH {RAW} SELECT DISTINCT * FROM ({explode_tag_names('latest')})"

RESOLVE_TAG_IDS = f"""
SELECT work_id, name, min(id) AS tag_id FROM ({PARSE_TAG_LIST}) JOIN tag_names USING (name) GROUP BY work_id, name"""

JOIN_WORK_TAGS = """
SELECT work_id, title, tag_id, name
FROM works LEFT JOIN (SELECT work_id, tag_id, name FROM work_tags JOIN tag_names ON id = tag_id) USING (work_id)"""

TAG_TOKENS = f"WITH {AS_STORED}, {TEXTS} SELECT work_id, unnest(repeat([term], tf)) AS term FROM tag_tf"

SUMMARY_NGRAMS = f"WITH {AS_STORED}, {TEXTS} SELECT work_id, unnest(repeat([term], tf)) AS term FROM summary_tf"

MODEL_ROUNDTRIP = f"""
WITH {STORED_MODEL}
SELECT work_id, title, kudos, coalesce(words, 0) AS words, complete, rating, authors,
       CAST((SELECT count(*) FROM features f WHERE f.work_id = works.work_id) AS INTEGER) AS features
FROM works"""

VECTOR_PAYLOAD = f"""
SELECT work_id, vector, {PAYLOAD} FROM works JOIN (SELECT work_id, vector FROM work_vectors) USING (work_id)"""
