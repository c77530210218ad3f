"""DuckDB SQL equivalents of the lexical model queries."""

from talekin.queries.common_sql import (
    AS_LOADED,
    AS_STORED,
    FRESH_RECORDS,
    LOADED,
    NEW_WORKS,
    RAW,
    STORED_MODEL,
    TEXTS,
    VOCABULARIES,
    select_top_n,
)

TRAIN_MODEL = f"WITH {STORED_MODEL} SELECT * FROM features"

TAG_VOCABULARY = f"WITH {STORED_MODEL} SELECT * FROM tag_terms"

TAG_COUNTS = (
    f"WITH {STORED_MODEL} SELECT * FROM tag_tf SEMI JOIN tag_terms USING (term)"
)

SUMMARY_VOCABULARY = f"WITH {STORED_MODEL} SELECT * FROM summary_terms"

SUMMARY_TFIDF = f"""
WITH {STORED_MODEL}
SELECT work_id, term, tf, weight FROM summary_tf JOIN unit_blocks USING (work_id, term) WHERE block = 'summary'"""

METADATA_FEATURES = f"WITH {AS_STORED}, {TEXTS} SELECT * FROM metadata"

TOP_TAG_FEATURES = f"""
WITH {STORED_MODEL}
SELECT CAST(row_number() OVER (ORDER BY millionths DESC, term) AS INTEGER) AS rank, term,
       round_even(millionths / 1e5, 0) / 10 AS corpus_weight
FROM (SELECT term, round(sum(weight) * 1e6) AS millionths FROM features WHERE block = 'tags' GROUP BY term)
QUALIFY rank <= 30"""

RELATED_TAGS = f"""
WITH {STORED_MODEL},
held AS (SELECT work_id, term, df FROM tag_tf JOIN tag_terms USING (term)),
meetings AS (
    SELECT a.term, b.term AS related_term, count(*) AS shared, count(*) / sqrt(a.df * b.df) AS similarity
    FROM held a JOIN held b ON a.work_id = b.work_id AND a.term <> b.term GROUP BY a.term, b.term, a.df, b.df
)
SELECT term, rank, related_term, shared, similarity FROM ({select_top_n("meetings", "term", "related_term")})"""

TRANSFORM_NEW_WORKS = f"WITH {STORED_MODEL}, {RAW} SELECT * FROM (WITH {NEW_WORKS} SELECT * FROM features)"

_BOTH_VOCABULARIES = f"""{TEXTS}, {VOCABULARIES}
SELECT 'tags' AS block, term, df FROM tag_terms UNION ALL SELECT 'summary', term, df FROM summary_terms"""

VOCABULARY_DRIFT = f"""
WITH {FRESH_RECORDS}, {LOADED},
earlier AS (WITH {AS_STORED}, {_BOTH_VOCABULARIES}),
later AS (WITH {AS_LOADED}, {_BOTH_VOCABULARIES})
SELECT block, term,
       CASE WHEN earlier.df IS NULL THEN 'added' WHEN later.df IS NULL THEN 'dropped' ELSE 'kept' END AS status,
       earlier.df AS df_before, later.df AS df_after
FROM earlier FULL JOIN later USING (block, term)"""

FEATURE_COVERAGE = f"""
WITH {STORED_MODEL},
of_tags AS (
    SELECT work_id, sum(tf) AS seen, sum(tf) FILTER (df > 0) AS kept
    FROM tag_tf LEFT JOIN tag_terms USING (term) GROUP BY 1
),
of_summaries AS (
    SELECT work_id, sum(tf) AS seen, sum(tf) FILTER (df > 0) AS kept
    FROM summary_tf LEFT JOIN summary_terms USING (term) GROUP BY 1
),
lengths AS (SELECT work_id, sum(weight * weight) AS squared FROM features GROUP BY 1)
SELECT work_id,
       CAST(coalesce(of_tags.seen, 0) AS BIGINT) AS tag_tokens,
       CAST(coalesce(of_tags.kept, 0) AS BIGINT) AS tag_tokens_kept,
       CAST(coalesce(of_summaries.seen, 0) AS BIGINT) AS summary_terms,
       CAST(coalesce(of_summaries.kept, 0) AS BIGINT) AS summary_terms_kept,
       CAST(round(coalesce(squared, 0)) AS INTEGER) AS squared_length
FROM works LEFT JOIN of_tags USING (work_id) LEFT JOIN of_summaries USING (work_id) LEFT JOIN lengths USING (work_id)"""
