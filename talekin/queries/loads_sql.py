"""DuckDB SQL equivalents of the load queries. Surrogate keys are omitted because new ones are arbitrary."""

from talekin.queries.common_sql import (
    ALL_RECORDS,
    CATALOG,
    IS_FRESH,
    FRESH_RECORDS,
    INTAKE,
    LOADED,
    PAYLOAD,
    RAW,
    RECORD_COLUMNS,
    RUN_TIME,
    VALUE_COLUMNS,
    explode_tag_names,
    concat_tags,
)
from talekin.schemas import WORK_VALUE_COLUMNS
from talekin.sources.stores import ARCHIVE_TABLES

_WORKS_AFTER_LOAD = f"SELECT * EXCLUDE (change), {concat_tags('w', 'loaded_links')} AS tags, change FROM loaded_works w"
_WORKS_OF_NEW_STORE = f"""
SELECT work_id, {VALUE_COLUMNS}, {RUN_TIME} AS insert_at, {concat_tags("w", "incoming_names")} AS tags FROM incoming w"""

WEEKLY_REFRESH = f"""
WITH {INTAKE}, {RAW},
incoming AS (
    SELECT * FROM (
        SELECT {RECORD_COLUMNS}, last_modified FROM latest WHERE {IS_FRESH}
        UNION ALL
        SELECT *, TIMESTAMPTZ '2026-03-01 00:00:00+00' FROM shaped SEMI JOIN intake USING (work_id))
    QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY last_modified DESC) = 1
),
incoming_names AS (SELECT DISTINCT * FROM ({explode_tag_names("incoming")})),
{LOADED}
SELECT work_id, change, {PAYLOAD}, {concat_tags("w", "loaded_links")} AS tags, 384 AS dimensions FROM loaded_works w
UNION ALL
SELECT work_id, 'vector_only', {PAYLOAD}, NULL, 384 FROM work_vectors ANTI JOIN loaded_works USING (work_id)"""

INGEST_FULL_CATALOG_WITHOUT_IDS = f"""
WITH {CATALOG},
incoming AS (FROM shaped SEMI JOIN results USING (work_id)),
incoming_names AS (SELECT DISTINCT * FROM ({explode_tag_names("incoming")}))
{_WORKS_OF_NEW_STORE}"""

LOAD_FRESH_RECORDS_WITHOUT_IDS = f"WITH {FRESH_RECORDS}, {LOADED} {_WORKS_AFTER_LOAD}"

UPSERT_FROM_CATALOG_WITHOUT_IDS = f"""
WITH {CATALOG},
incoming AS (FROM shaped),
incoming_names AS (
    SELECT DISTINCT * FROM (SELECT id AS work_id, unnest(tags) AS name FROM sighted WHERE language = 'English')
    WHERE name IS NOT NULL
),
{LOADED}
{_WORKS_AFTER_LOAD}"""

REBUILD_FROM_RAW_WITHOUT_IDS = f"WITH {ALL_RECORDS} {_WORKS_OF_NEW_STORE}"

IMPORT_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{column}' AS column_name, {position} AS position, "
    f"count(*) AS row_count, count(*) - count({column}) AS null_count FROM {name}"
    for name, table in ARCHIVE_TABLES.items()
    for position, column in enumerate(table.columns, 1)
)

UPSERT_WORKS_WITHOUT_IDS = f"WITH {FRESH_RECORDS}, {LOADED} SELECT * FROM loaded_works"

INSERT_NEW_TAGS_WITHOUT_IDS = f"""
WITH {FRESH_RECORDS}
SELECT name, false AS is_new FROM tag_names
UNION
SELECT name, true FROM incoming_names ANTI JOIN tag_names USING (name)"""

REPLACE_WORK_TAGS_WITHOUT_IDS = (
    f"WITH {FRESH_RECORDS}, {LOADED} SELECT * FROM loaded_links"
)

CASCADE_DELETE = f"""
WITH surviving AS (
    SELECT work_id, name FROM work_tags
    JOIN (SELECT id, name FROM tag_names ANTI JOIN takedowns ON id = tag_id) ON id = tag_id
)
SELECT work_id, tags, links, linked_before - links AS links_removed FROM (
    SELECT work_id, {concat_tags("w", "surviving")} AS tags,
           (SELECT count(*) FROM surviving s WHERE s.work_id = w.work_id) AS links,
           (SELECT count(*) FROM work_tags t WHERE t.work_id = w.work_id) AS linked_before
    FROM works w ANTI JOIN takedowns USING (work_id))"""


def _violations(
    rule: str, target: str, relation: str, value_expr: str, condition: str
) -> str:
    return f"""
    SELECT '{rule}' AS rule, '{target}' AS target, CAST({value_expr} AS VARCHAR) AS offender, count(*) AS occurrences
    FROM {relation} WHERE {condition} GROUP BY 3 HAVING count(*) > {1 if rule == "unique" else 0}"""


_UNIQUE_KEYS = ("works.id", "works.work_id", "tag_names.id", "tag_names.name")
_FOREIGN_KEYS = {
    "work_tags.work_id": "SELECT work_id FROM works",
    "work_tags.tag_id": "SELECT id FROM tag_names",
}

CHECK_INTEGRITY = f"WITH {FRESH_RECORDS}" + "\nUNION ALL".join(
    [
        *(
            _violations("not_null", key, key.split(".")[0], "''", f"{key} IS NULL")
            for key in (*_UNIQUE_KEYS, *_FOREIGN_KEYS)
        ),
        *(
            _violations("unique", key, key.split(".")[0], key, f"{key} IS NOT NULL")
            for key in _UNIQUE_KEYS
        ),
        *(
            _violations(
                "foreign_key",
                key,
                "work_tags",
                key,
                f"{key} NOTNULL AND ({key} IN ({parent_sql})) IS NOT TRUE",
            )
            for key, parent_sql in _FOREIGN_KEYS.items()
        ),
        _violations(
            "unique",
            "work_tags",
            "work_tags",
            "work_id || ':' || tag_id",
            "work_id + tag_id IS NOT NULL",
        ),
        _violations(
            "unique",
            "incoming",
            f"({explode_tag_names('incoming')})",
            "work_id || ':' || name",
            "true",
        ),
    ]
)

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN w.{name} IS DISTINCT FROM works.{name} THEN '{name}' END"
    for name in WORK_VALUE_COLUMNS
)

LOAD_CHANGE_FEED = f"""
WITH {FRESH_RECORDS}, {LOADED},
gained AS (SELECT work_id, name FROM loaded_links EXCEPT FROM stored_links),
lost AS (FROM stored_links EXCEPT SELECT work_id, name FROM loaded_links)
SELECT work_id,
       CASE WHEN id IS NULL THEN 'inserted'
            WHEN changed_columns || tags_added || tags_removed = '' THEN 'unchanged' ELSE 'changed' END AS change,
       changed_columns, tags_added, tags_removed
FROM (SELECT work_id, id, CASE WHEN id IS NULL THEN '' ELSE concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns,
             {concat_tags("w", "gained")} AS tags_added, {concat_tags("w", "lost")} AS tags_removed
      FROM incoming w LEFT JOIN works USING (work_id))"""
