"""DuckDB SQL equivalents of the corpus and tag queries."""

from talekin.queries.common_sql import (
    AS_STORED,
    STORED_LINKS,
    TEXTS,
    clean_tag_pieces,
    concat_tags,
)

CORPUS = f"""
WITH {STORED_LINKS}
SELECT work_id, title, coalesce(summary, '') AS summary, rating, coalesce(words, 0) AS words, complete, kudos,
       authors, {concat_tags("works", "stored_links")} AS tags
FROM works"""

RANK_BY_POPULARITY = """
SELECT row_number() OVER (ORDER BY kudos DESC NULLS FIRST, work_id) AS rank, work_id, title, kudos,
       coalesce(words, 0) AS words, complete, rating, authors
FROM works"""

CLEAN_TAGS = f"""
SELECT id AS tag_id, CAST(piece AS INTEGER) AS piece, outcome, cleaned FROM ({clean_tag_pieces("tag_names")})"""

CLEAN_SUMMARY = f"WITH {AS_STORED}, {TEXTS} SELECT * FROM summaries"

EMBEDDING_TEXT = f"WITH {AS_STORED}, {TEXTS} SELECT * FROM texts"

INSPECT_TAGS = f"""
WITH {AS_STORED}, {TEXTS}
SELECT works.work_id, title, {concat_tags("works", "links")} AS raw_tags, CAST(count(piece) AS INTEGER) AS raw_count,
       coalesce(string_agg(cleaned, ' ' ORDER BY name, piece), '') AS cleaned_tags,
       CAST(count(cleaned) AS INTEGER) AS cleaned_count
FROM works LEFT JOIN link_pieces USING (work_id) GROUP BY works.work_id, title"""

TAG_USAGE = """
SELECT id AS tag_id, name, count(work_id) AS work_count,
       count(work_id) / (SELECT greatest(count(*), 1) FROM works) AS share
FROM tag_names LEFT JOIN (FROM work_tags SEMI JOIN works USING (work_id)) ON id = tag_id GROUP BY id, name"""

TAG_VARIANTS = f"""
WITH signed AS (
    SELECT id AS tag_id, name,
           array_to_string(regexp_extract_all(lower(string_agg(cleaned, ' ' ORDER BY piece)), '[a-z_][a-z0-9_]+'), ' ')
               AS signature,
           (SELECT count(*) FROM work_tags WHERE work_tags.tag_id = id) AS links
    FROM ({clean_tag_pieces("tag_names")}) GROUP BY id, name
)
SELECT *, count(*) OVER (PARTITION BY signature) AS variants,
       first_value(name) OVER (PARTITION BY signature ORDER BY links DESC, name) AS main_name
FROM signed WHERE signature <> '' QUALIFY variants > 1"""
