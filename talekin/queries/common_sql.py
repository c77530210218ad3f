"""DuckDB SQL common table expressions (CTEs) shared by multiple queries."""

from talekin.queries.common import WEEKLY_RUN
from talekin.schemas import RECORD_SCHEMA, WORK_VALUE_COLUMNS

RUN_TIME = "TIMESTAMP '2026-03-01 00:00:00'"
IS_FRESH = "last_modified > TIMESTAMPTZ '2026-02-22 00:00:00+00'"
WHITESPACE = r"[\t\n\v\f\r\x{85}\p{Z}]"

RECORD_COLUMNS = ", ".join(RECORD_SCHEMA)
VALUE_COLUMNS = ", ".join(WORK_VALUE_COLUMNS)
PAYLOAD = """
    coalesce(title, '') AS title, coalesce(kudos, 0) AS kudos, coalesce(words, 0) AS words,
    coalesce(complete, false) AS complete, coalesce(rating, '') AS rating, coalesce(authors, '') AS authors"""


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def normalize_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, '{WHITESPACE}+', ' ', 'g'), ' ')"


def round_for_display(score: str) -> str:
    return f"round_even(round({score} * 1e9) / 1e5, 0) / 1e4"


def explode_tag_names(relation: str) -> str:
    """Build a query that explodes the comma-separated `tags` column into one (`work_id`, `name`) row per tag."""
    exploded_sql = (
        f"SELECT work_id, unnest(string_split(tags, ',')) AS piece FROM {relation}"
    )
    return f"SELECT work_id, {strip_whitespace('piece')} AS name FROM ({exploded_sql}) WHERE name <> ''"


def concat_tags(work_alias: str, links_table: str) -> str:
    tags_sql = f"SELECT string_agg(name, ' | ' ORDER BY name) FROM {links_table} l WHERE l.work_id = {work_alias}.work_id"
    return f"coalesce(({tags_sql}), '')"


def select_top_n(
    relation: str,
    partition_key: str = "seed_id",
    tiebreaker: str = "work_id",
    n: int = 10,
) -> str:
    window_spec = (
        f"PARTITION BY {partition_key} ORDER BY round(similarity, 9) DESC, {tiebreaker}"
    )
    return f"SELECT *, CAST(row_number() OVER ({window_spec}) AS INTEGER) AS rank FROM {relation} QUALIFY rank <= {n}"


CATALOG = f"""
sighted AS (
    SELECT * FROM source_works QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_at DESC) = 1
),
results AS (
    SELECT id AS work_id, title, language, kudos, count(*) OVER () AS total_results,
           CAST(row_number() OVER (ORDER BY kudos DESC NULLS LAST, id) AS INTEGER) AS rank
    FROM sighted WHERE list_contains(relationships, '{WEEKLY_RUN.pairing}')
),
flattened AS (
    SELECT id AS work_id, title, CAST(date_published AS DATE) AS publish_date,
           CAST(date_updated AS DATE) AS update_date, bookmarks, words, nchapters AS num_chapters, complete,
           CASE WHEN characters IS NOT NULL THEN coalesce(list_aggr(characters, 'string_agg', ','), '') END
               AS characters,
           comments, hits, kudos, rating, restricted, summary, CAST(len(collections) AS INTEGER) AS collections,
           CASE WHEN tags IS NOT NULL THEN coalesce(list_aggr(tags, 'string_agg', ','), '') END AS tags,
           CASE WHEN len(series) > 0 THEN series[1].name ELSE 'Standalone' END AS series,
           CASE WHEN authors IS NOT NULL
                THEN coalesce(list_aggr([a.username FOR a IN authors], 'string_agg', ','), '') END AS authors,
           language
    FROM sighted
),
shaped AS (SELECT * EXCLUDE (language) FROM flattened WHERE language = 'English')"""

INTAKE = f"""{CATALOG},
candidates AS (
    SELECT work_id, language, kudos, CASE WHEN last_modified IS NULL THEN 'new' ELSE 'stale' END AS state,
           last_modified
    FROM results LEFT JOIN (SELECT object_key, max(last_modified) AS last_modified FROM raw_objects GROUP BY 1)
         ON object_key = 'works/' || work_id || '.json'
    WHERE ({IS_FRESH}) IS NOT TRUE
),
intake AS (
    SELECT CAST(row_number() OVER (ORDER BY kudos DESC NULLS LAST, work_id) AS INTEGER) AS rank, work_id, kudos, state
    FROM candidates WHERE language = 'English' QUALIFY rank <= 5000
)"""


def _typed_field(name: str, data_type: str) -> str:
    json_types = {
        "string": "'VARCHAR'",
        "date": "'VARCHAR'",
        "boolean": "'BOOLEAN'",
    }.get(data_type, "'BIGINT', 'UBIGINT'")
    text = f"json_extract_string(doc, '$.{name}')"
    date_check = (
        f" AND regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
        if data_type == "date"
        else ""
    )
    type_check = f"json_type(doc, '$.{name}') IN ({json_types}){date_check}"
    return f"CASE WHEN {type_check} THEN TRY_CAST({text} AS {data_type}) END AS {name}"


_TYPE_MISMATCH = " OR ".join(
    f"({name} IS NULL AND json_type(doc, '$.{name}') <> 'NULL')"
    for name in RECORD_SCHEMA
)

RAW = rf"""
documents_written AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc
    FROM (SELECT DISTINCT object_key, last_modified, body FROM raw_objects WHERE starts_with(object_key, 'works/'))
),
parsed AS (
    SELECT * EXCLUDE (doc),
           CASE WHEN NOT regexp_full_match(object_key, 'works/[0-9]{{1,18}}\.json') THEN 'bad_key'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN coalesce(json_type(doc, '$.work_id'), 'NULL') = 'NULL' THEN 'no_work_id'
                WHEN {_TYPE_MISMATCH} THEN 'bad_value' END AS reason
    FROM (SELECT *, {", ".join(_typed_field(*field) for field in RECORD_SCHEMA.items())} FROM documents_written)
),
valid_writes AS (SELECT * EXCLUDE (reason) FROM parsed WHERE reason IS NULL),
latest AS (
    SELECT * FROM valid_writes
    QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY last_modified DESC, body DESC, object_key DESC) = 1
)"""

# Defines `incoming` (this week's records) and `incoming_names` (their tag names).
FRESH_RECORDS = f"""{RAW},
incoming AS (SELECT * FROM latest WHERE {IS_FRESH}),
incoming_names AS (SELECT DISTINCT * FROM ({explode_tag_names("incoming")}))"""

# The same CTEs over the full raw zone: each work's latest write, and the tag names from its latest write with tags.
ALL_RECORDS = f"""{RAW},
incoming AS (FROM latest),
last_tagged AS (
    SELECT * FROM valid_writes WHERE regexp_replace(tags, ',|{WHITESPACE}', '', 'g') <> ''
    QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY last_modified DESC, body DESC) = 1
),
incoming_names AS (SELECT DISTINCT * FROM ({explode_tag_names("last_tagged")}))"""

STORED_LINKS = "stored_links AS (SELECT work_id, name FROM work_tags JOIN tag_names ON id = tag_id)"

# Table state after loading `incoming` and `incoming_names`. Surrogate keys are omitted because new ones are arbitrary.
LOADED = f"""{STORED_LINKS},
loaded_works AS (
    SELECT work_id, {", ".join(f"incoming.{name}" for name in WORK_VALUE_COLUMNS)},
           CASE WHEN works.id IS NULL THEN {RUN_TIME} ELSE insert_at END AS insert_at,
           CASE WHEN works.id IS NULL THEN 'inserted' ELSE 'updated' END AS change
    FROM incoming LEFT JOIN works USING (work_id)
    UNION ALL
    SELECT work_id, {VALUE_COLUMNS}, insert_at, 'kept' FROM works ANTI JOIN incoming USING (work_id)
),
loaded_links AS (
    SELECT work_id, name, true AS replaced FROM incoming_names
    UNION ALL
    SELECT DISTINCT work_id, name, false FROM stored_links ANTI JOIN incoming_names USING (work_id)
)"""

# The CTEs below read from `items` and `links`. These bind those names to the stored or the post-load tables.
AS_STORED = "items AS (FROM works), links AS (SELECT work_id, name FROM work_tags JOIN tag_names ON id = tag_id)"
AS_LOADED = (
    "items AS (FROM loaded_works), links AS (SELECT work_id, name FROM loaded_links)"
)


def clean_tag_pieces(relation: str) -> str:
    """Build a query that splits `name` on ' | ' into one row per piece, with its position, outcome and cleaned text."""
    tokens = r"regexp_extract_all(tag, '[\pL\pN_]+|[^\pL\pN_]+')"
    non_surname_tokens = (
        f"[run FOR run IN {tokens} IF NOT list_contains(surnames, lower(run))]"
    )
    tag_without_surnames = normalize_whitespace(
        f"coalesce(array_to_string({non_surname_tokens}, ''), '')"
    )
    return f"""
    SELECT *, CASE WHEN outcome = 'kept' THEN translate(rest, ' /', '__') END AS cleaned FROM (
        SELECT *, CASE WHEN tag = '' THEN 'blank'
                       WHEN len(string_split(tag, ' ')) > 6 THEN 'too_long'
                       WHEN lower(tag) IN (SELECT lower(unnest([first_name, first_name || ' ' || surname]))
                                           FROM cast_names WHERE drop_alone) THEN 'bare_name'
                       WHEN length(rest) < 3 THEN 'too_short' ELSE 'kept' END AS outcome
        FROM (SELECT *, {tag_without_surnames} AS rest FROM (
            SELECT *, {normalize_whitespace("part")} AS tag, (SELECT coalesce(list(lower(surname)), []) FROM cast_names) AS surnames
            FROM (SELECT *, unnest(string_split(name, ' | ')) AS part,
                         generate_subscripts(string_split(name, ' | '), 1) AS piece FROM {relation}))))"""


# Matches placeholder summaries: apologies, references such as "see tags", or a single short line.
_PLACEHOLDER_PATTERN = (
    rf"(?i)^{WHITESPACE}*(i{WHITESPACE}+)?(suck|am{WHITESPACE}+bad){WHITESPACE}+at{WHITESPACE}+summar"
    rf"|see{WHITESPACE}+(inside|tags|notes)|what{WHITESPACE}+it{WHITESPACE}+says"
    r"|^[^\n]{0,25}\n?$"
)

TEXTS = rf"""
link_pieces AS ({clean_tag_pieces("(FROM links SEMI JOIN items USING (work_id))")}),
summaries AS (
    SELECT work_id, CASE WHEN summary IS NULL OR regexp_matches(summary, '{_PLACEHOLDER_PATTERN}')
                         THEN '' ELSE {strip_whitespace("summary")} END AS cleaned
    FROM items
),
texts AS (
    SELECT work_id, trim(coalesce(tags, '') || ' ' || cleaned, ' ') AS text
    FROM summaries LEFT JOIN (
        SELECT work_id, string_agg(cleaned, ' ' ORDER BY name, piece) AS tags FROM link_pieces GROUP BY 1
    ) USING (work_id)
),
tag_tf AS (
    SELECT work_id, term, count(*) AS tf
    FROM (SELECT work_id, unnest(regexp_extract_all(lower(cleaned), '[a-z_][a-z0-9_]+')) AS term FROM link_pieces)
    GROUP BY ALL
),
summary_tf AS (
    SELECT work_id, term, count(*) AS tf
    FROM (SELECT work_id, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
          FROM (SELECT work_id, regexp_extract_all(lower(cleaned), '[\pL\pN_]{{2,}}') AS words FROM summaries))
    GROUP BY ALL
),
metadata AS (
    SELECT work_id,
           CASE WHEN words > 100000 THEN 3 WHEN words > 30000 THEN 2 WHEN words > 5000 THEN 1 ELSE 0 END / 3
               AS words_bucket,
           CAST(complete IS TRUE AS DOUBLE) AS is_complete,
           CAST(rating IS NOT DISTINCT FROM 'General Audiences' AS DOUBLE) AS rating_gen,
           CAST(rating IS NOT DISTINCT FROM 'Teen And Up Audiences' AS DOUBLE) AS rating_teen,
           CAST(rating IS NOT DISTINCT FROM 'Mature' AS DOUBLE) AS rating_mature,
           CAST(rating IS NOT DISTINCT FROM 'Explicit' AS DOUBLE) AS rating_explicit
    FROM items
)"""


def _vocabulary(tf_table: str, max_terms: int) -> str:
    return f"""
    SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS idx, df, cf FROM (
        SELECT term, count(*) AS df, CAST(sum(tf) AS BIGINT) AS cf FROM {tf_table}
        GROUP BY term HAVING df >= 2 ORDER BY cf DESC, term LIMIT {max_terms})"""


VOCABULARIES = f"""
tag_terms AS ({_vocabulary("tag_tf", 10_000)}),
summary_terms AS (
    SELECT *, ln((1 + (SELECT count(*) FROM items)) / (1 + df)) + 1 AS idf FROM ({_vocabulary("summary_tf", 15_000)})
)"""

FEATURES = """
unit_blocks AS (
    SELECT work_id, block, term, value / sqrt(sum(value * value) OVER (PARTITION BY work_id, block)) AS weight FROM (
        SELECT work_id, 'tags' AS block, term, CAST(tf AS DOUBLE) AS value FROM tag_tf SEMI JOIN tag_terms USING (term)
        UNION ALL
        SELECT work_id, 'summary', term, (1 + ln(tf)) * idf FROM summary_tf JOIN summary_terms USING (term)
        UNION ALL
        SELECT work_id, 'meta', term, value
        FROM (UNPIVOT metadata ON COLUMNS(* EXCLUDE (work_id)) INTO NAME term VALUE value) WHERE value <> 0)
),
features AS (
    SELECT * REPLACE (weight * CASE block WHEN 'tags' THEN 3 WHEN 'summary' THEN 1 ELSE 2 END AS weight)
    FROM unit_blocks
),
unit_features AS (
    SELECT * REPLACE (weight / sqrt(sum(weight * weight) OVER (PARTITION BY work_id)) AS weight) FROM features
)"""

MODEL = f"{TEXTS}, {VOCABULARIES}, {FEATURES}"
STORED_MODEL = f"{AS_STORED}, {MODEL}"

# Features of works that have landed but are not loaded yet. The enclosing statement must include STORED_MODEL and RAW.
NEW_WORKS = f"""
items AS (FROM latest ANTI JOIN works USING (work_id)),
links AS (SELECT DISTINCT * FROM ({explode_tag_names("items")})),
{TEXTS}, {FEATURES}"""

UPSERTED_VECTORS = f"""
WITH winners AS (
    SELECT work_id, vector, {PAYLOAD}, update_id FROM vector_updates
    WHERE work_id IS NOT NULL AND len(vector) = 384 AND len([x FOR x IN vector IF isfinite(x)]) = 384
    QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY written_at DESC, update_id DESC) = 1
)
SELECT * FROM winners UNION ALL BY NAME SELECT * FROM work_vectors ANTI JOIN winners USING (work_id)"""
