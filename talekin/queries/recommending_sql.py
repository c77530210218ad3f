"""DuckDB SQL equivalents of the exact recommendation queries. They score every pair, so only suit small tables."""

from talekin.queries.common_sql import (
    AS_LOADED,
    FRESH_RECORDS,
    LOADED,
    MODEL,
    STORED_MODEL,
    round_for_display,
    select_top_n,
)

_SHELVED_WORK_IDS = "SELECT work_id FROM shelf_works"


def _most_liked(table: str) -> str:
    return (
        f"SELECT work_id FROM {table} ORDER BY kudos DESC NULLS LAST, work_id LIMIT 1"
    )


def _lexical_ctes(seed_query: str) -> str:
    return f"""
products AS (
    SELECT s.work_id AS seed_id, w.work_id, block, term, s.weight * w.weight AS product
    FROM unit_features s JOIN unit_features w USING (block, term) WHERE s.work_id IN ({seed_query})
),
lexical_scores AS (
    SELECT seed_id, work_id, coalesce(sum(product), 0) AS similarity
    FROM (SELECT work_id, unnest((SELECT list(work_id) FROM items WHERE work_id IN ({seed_query}))) AS seed_id FROM items)
    LEFT JOIN products USING (seed_id, work_id) GROUP BY ALL
),
lexical_top AS ({select_top_n("(FROM lexical_scores WHERE seed_id <> work_id)")})"""


def _cosine(left: str, right: str) -> str:
    norm_product = (
        f"sqrt(list_dot_product({left}, {left}) * list_dot_product({right}, {right}))"
    )
    return f"coalesce(list_dot_product({left}, {right}) / nullif({norm_product}, 0), 0)"


def _semantic_ctes(seed_query: str, candidate_filter: str = "true") -> str:
    return f"""
points AS (SELECT * REPLACE (CAST(vector AS DOUBLE[]) AS vector) FROM work_vectors),
semantic_scores AS (
    SELECT s.work_id AS seed_id, w.work_id, {_cosine("s.vector", "w.vector")} AS similarity
    FROM (FROM points WHERE work_id IN ({seed_query})) s JOIN (FROM points WHERE {candidate_filter}) w ON s.work_id <> w.work_id
),
semantic_top AS ({select_top_n("semantic_scores")})"""


def _select_display_columns(ranked_cte: str, display_table: str) -> str:
    return f"""
SELECT seed_id, rank, work_id, title, {round_for_display("similarity")} AS similarity, kudos, coalesce(words, 0) AS words,
       complete, rating, authors
FROM {ranked_cte} JOIN {display_table} USING (work_id)"""


RECOMMEND = f"WITH {STORED_MODEL}, {_lexical_ctes(_most_liked('works'))} {_select_display_columns('lexical_top', 'works')}"

RECOMMEND_BATCH = f"WITH {STORED_MODEL}, {_lexical_ctes(_SHELVED_WORK_IDS)} {_select_display_columns('lexical_top', 'works')}"

COSINE_SCORES = f"WITH {STORED_MODEL}, {_lexical_ctes(_most_liked('works'))} SELECT * FROM lexical_scores"

RECOMMEND_SEMANTIC = f"WITH {_semantic_ctes(_most_liked('work_vectors'))} {_select_display_columns('semantic_top', 'work_vectors')}"

RECOMMEND_SEMANTIC_BATCH = f"WITH {_semantic_ctes(_SHELVED_WORK_IDS)} {_select_display_columns('semantic_top', 'work_vectors')}"

RECOMMEND_FILTERED = f"""
WITH {_semantic_ctes(_SHELVED_WORK_IDS, "complete AND rating IN ('General Audiences', 'Teen And Up Audiences')")}
{_select_display_columns("semantic_top", "work_vectors")}"""

RECOMMEND_HYBRID = f"""
WITH {STORED_MODEL}, {_lexical_ctes(_SHELVED_WORK_IDS)}, {_semantic_ctes(_SHELVED_WORK_IDS)},
blended AS (
    SELECT seed_id, work_id, l.similarity AS lexical, coalesce(s.similarity, 0) AS semantic,
           (lexical + semantic) / 2 AS similarity
    FROM lexical_scores l LEFT JOIN semantic_scores s USING (seed_id, work_id) WHERE seed_id <> work_id
)
SELECT seed_id, rank, work_id, similarity, lexical, semantic FROM ({select_top_n("blended")})"""

RECOMMEND_FOR_SHELF = f"""
WITH {STORED_MODEL}, {_lexical_ctes(_SHELVED_WORK_IDS)},
means AS (
    SELECT shelf, work_id, avg(similarity) AS similarity
    FROM (SELECT DISTINCT shelf, work_id AS seed_id FROM shelf_works) JOIN lexical_scores USING (seed_id) GROUP BY ALL
)
SELECT shelf, rank, work_id, title, similarity
FROM ({select_top_n("(FROM means ANTI JOIN shelf_works USING (shelf, work_id))", "shelf")}) JOIN works USING (work_id)"""


def _walk_step(step: int) -> str:
    return f"""
mass_{step} AS (
    SELECT shelf, work_id, sum(mass) AS mass FROM (
        SELECT shelf, work_id, 0.85 * mass / tag_degree AS mass
        FROM (SELECT shelf, tag_id, sum(mass / work_degree) AS mass
              FROM mass_{step - 1} JOIN graph USING (work_id) GROUP BY ALL) JOIN graph USING (tag_id)
        UNION ALL
        SELECT shelf, work_id, 0.15 * mass FROM mass_0)
    GROUP BY ALL
)"""


RECOMMEND_TAG_WALK = f"""
WITH graph AS (
    SELECT work_id, tag_id, count(*) OVER (PARTITION BY work_id) AS work_degree,
           count(*) OVER (PARTITION BY tag_id) AS tag_degree
    FROM work_tags SEMI JOIN works USING (work_id) SEMI JOIN tag_names ON tag_id = tag_names.id
),
mass_0 AS (
    SELECT shelf, work_id, 1 / count(*) OVER (PARTITION BY shelf) AS mass
    FROM (SELECT DISTINCT shelf, work_id FROM shelf_works SEMI JOIN graph USING (work_id))
),
{",".join(_walk_step(step) for step in range(1, 11))}
SELECT shelf, CAST(row_number() OVER (PARTITION BY shelf ORDER BY round(mass, 12) DESC, work_id) AS INTEGER) AS rank,
       work_id, mass
FROM mass_10 ANTI JOIN shelf_works USING (shelf, work_id) QUALIFY rank <= 10"""

SIMILAR_AUTHORS = f"""
WITH credits AS (
    SELECT * FROM (
        SELECT work_id, CAST(vector AS DOUBLE[]) AS vector, unnest(list_distinct(string_split(authors, ','))) AS author
        FROM work_vectors)
    WHERE author <> ''
),
elements AS (
    SELECT author, place, sum(coalesce(value / nullif(norm, 0), 0)) AS total, count(*) AS points
    FROM (SELECT author, norm, unnest(vector) AS value, generate_subscripts(vector, 1) AS place
          FROM (SELECT *, sqrt(list_dot_product(vector, vector)) AS norm FROM credits))
    GROUP BY author, place
),
profiles AS (SELECT author, points, list(total ORDER BY place) AS profile FROM elements GROUP BY author, points),
scores AS (
    SELECT s.author AS seed_author, w.author, {_cosine("s.profile", "w.profile")} AS similarity, w.points
    FROM (FROM profiles WHERE author IN (SELECT author FROM credits SEMI JOIN shelf_works USING (work_id))) s
    JOIN profiles w ON s.author <> w.author
)
SELECT seed_author, rank, author, similarity, points FROM ({select_top_n("scores", "seed_author", "author")})"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH {STORED_MODEL}, {_lexical_ctes(_SHELVED_WORK_IDS)}
SELECT seed_id, rank, work_id,
       coalesce(sum(product) FILTER (block = 'tags'), 0) AS from_tags,
       coalesce(sum(product) FILTER (block = 'summary'), 0) AS from_summary,
       coalesce(sum(product) FILTER (block = 'meta'), 0) AS from_meta,
       coalesce(string_agg(term, ' ' ORDER BY term) FILTER (block = 'tags'), '') AS shared_tags
FROM lexical_top LEFT JOIN products USING (seed_id, work_id) GROUP BY seed_id, rank, work_id"""

WEIGHT_SWEEP = f"""
WITH {STORED_MODEL},
trials AS (SELECT [[3, 1, 2], [1, 1, 1], [3, 1, 0], [1, 0, 0], [0, 1, 0]]),
reweighted AS (
    SELECT trial, work_id, block, term, value / sqrt(sum(value * value) OVER (PARTITION BY trial, work_id)) AS weight
    FROM (SELECT *, weight * trial[list_position(['tags', 'summary', 'meta'], block)] AS value
          FROM (SELECT *, unnest((FROM trials)) AS trial FROM unit_blocks))
    WHERE value > 0
),
products AS (
    SELECT trial, s.work_id AS seed_id, w.work_id, sum(s.weight * w.weight) AS product
    FROM reweighted s JOIN reweighted w USING (trial, block, term) WHERE s.work_id IN ({_SHELVED_WORK_IDS}) GROUP BY ALL
),
scores AS (
    SELECT trial, seed_id, work_id, coalesce(product, 0) AS similarity
    FROM (SELECT *, unnest((FROM trials)) AS trial FROM (
        SELECT work_id, unnest((SELECT list(work_id) FROM works WHERE work_id IN ({_SHELVED_WORK_IDS}))) AS seed_id FROM works))
    LEFT JOIN products USING (trial, seed_id, work_id) WHERE seed_id <> work_id
)
SELECT trial[1] AS w_tags, trial[2] AS w_summary, trial[3] AS w_meta, seed_id, rank, work_id, similarity
FROM ({select_top_n("scores", "trial, seed_id")})"""

RETRAIN_AFTER_LOAD = f"""
WITH {FRESH_RECORDS}, {LOADED},
earlier AS (WITH {STORED_MODEL}, {_lexical_ctes(_SHELVED_WORK_IDS)} SELECT seed_id, work_id, rank AS previous_rank FROM lexical_top),
later AS (WITH {AS_LOADED}, {MODEL}, {_lexical_ctes(_SHELVED_WORK_IDS)} SELECT * FROM lexical_top)
SELECT seed_id, rank, work_id, {round_for_display("similarity")} AS similarity, previous_rank
FROM later LEFT JOIN earlier USING (seed_id, work_id)"""

MISSING_SEEDS = """
SELECT recommender, work_id, count(DISTINCT request_id) AS requests, max(requested_at) AS last_requested
FROM work_requests
WHERE work_id IS NOT NULL
  AND (recommender = 'lexical' AND work_id NOT IN (SELECT work_id FROM works)
       OR recommender = 'semantic' AND work_id NOT IN (SELECT work_id FROM work_vectors))
GROUP BY recommender, work_id"""

RECOMMENDER_AGREEMENT = f"""
WITH {STORED_MODEL}, {_lexical_ctes(_SHELVED_WORK_IDS)}, {_semantic_ctes(_SHELVED_WORK_IDS)},
lists AS (
    SELECT seed.work_id AS seed_id,
           coalesce((SELECT list(work_id ORDER BY rank) FROM lexical_top t WHERE t.seed_id = seed.work_id), []) AS one,
           coalesce((SELECT list(work_id ORDER BY rank) FROM semantic_top t WHERE t.seed_id = seed.work_id), []) AS two
    FROM works seed SEMI JOIN work_vectors USING (work_id) SEMI JOIN shelf_works USING (work_id)
)
SELECT seed_id, CAST(len(list_intersect(one, two)) AS INTEGER) AS shared,
       shared / greatest(len(list_distinct(one || two)), 1) AS jaccard, (one[1] = two[1]) IS TRUE AS same_first
FROM lists"""

EVALUATE_RECOMMENDERS = f"""
WITH {STORED_MODEL}, {_lexical_ctes(_SHELVED_WORK_IDS)}, {_semantic_ctes(_SHELVED_WORK_IDS)},
mate_pairs AS (
    SELECT unnest(['lexical', 'semantic']) AS recommender, s.work_id AS seed_id, w.work_id
    FROM works s JOIN works w USING (series, authors)
    WHERE series <> 'Standalone' AND s.work_id <> w.work_id AND s.work_id IN ({_SHELVED_WORK_IDS})
),
listed AS (SELECT 'lexical' AS recommender, * FROM lexical_top UNION ALL SELECT 'semantic', * FROM semantic_top)
SELECT recommender, seed_id, count(*) AS mates, CAST(count(rank) AS INTEGER) AS hits,
       count(rank) / least(count(*), 10) AS recall, coalesce(1 / min(rank), 0) AS reciprocal_rank
FROM mate_pairs LEFT JOIN listed USING (recommender, seed_id, work_id) GROUP BY recommender, seed_id"""
