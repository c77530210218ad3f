"""Build the modelling corpus: each work with its raw or cleaned tags.

Tag names are cleaned once in the tag table, before the join to the much larger link table. Tags are then
aggregated into one row per work. The array size is bounded because a work's tags come from a single source record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talekin.functions.tags import (
    clean_tag,
    cleaned_tags,
    join_tag_names,
    tag_pieces,
    tag_terms,
)
from talekin.functions.text import embedding_text
from talekin.operators.lookups import MAX_KEYS_IN_FILTER, semi_join_keys
from talekin.operators.ordering import add_global_row_number
from talekin.operators.upserts import parse_tag_names
from talekin.runtime import estimate_size_bytes, spread
from talekin.schemas import DISPLAY_COLUMNS
from talekin.settings import TagRules
from talekin.sources.tables import Tables

# Input columns of the lexical model, in addition to tags.
MODEL_INPUTS = ("summary", "words", "complete", "rating")

MAX_BROADCAST_TAG_BYTES = 8 << 20


def join_links_to_tags(tables: Tables, **derived_columns: Column) -> DataFrame:
    """Inner join links to tags, returning `work_id`, `tag_id`, `name` and any columns derived from the name."""
    tags = tables.tag_names.withColumnRenamed("id", "tag_id")
    enriched_tags = (
        spread(tags).withColumns(derived_columns) if derived_columns else tags
    )
    # Above the broadcast threshold both sides are shuffled, and AQE splits partitions skewed by a hot tag.
    strategy = (
        "broadcast" if estimate_size_bytes(tags) <= MAX_BROADCAST_TAG_BYTES else "merge"
    )
    return tables.work_tags.join(enriched_tags.hint(strategy), "tag_id")


def _with_aggregated_lists(
    works: DataFrame, links: DataFrame, **aggregations: Column
) -> DataFrame:
    """Add array columns aggregated over each work's links. Untagged works get empty arrays."""
    aggregated = links.groupBy("work_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    joined = works.join(aggregated.hint("merge"), "work_id", "left")
    return joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in aggregations}
    )


def with_tag_names(tables: Tables) -> DataFrame:
    """Return works with `names`, an unordered array of their tag names."""
    return _with_aggregated_lists(
        tables.works, join_links_to_tags(tables), names=F.collect_list("name")
    )


def with_tags(tables: Tables) -> DataFrame:
    """Return works with `tags`, a string of their tag names concatenated in code point order."""
    return (
        with_tag_names(tables).withColumn("tags", join_tag_names("names")).drop("names")
    )


def build_corpus(tables: Tables) -> DataFrame:
    columns = (
        "work_id",
        "title",
        "summary",
        "rating",
        "words",
        "complete",
        "kudos",
        "authors",
        "tags",
    )
    return fill_defaults(with_tags(tables)).select(*columns)


def fill_defaults(works: DataFrame) -> DataFrame:
    return works.fillna({"summary": "", "words": 0})


def build_display_index(works: DataFrame) -> DataFrame:
    """Select the columns displayed with a recommendation."""
    return works.select("work_id", *DISPLAY_COLUMNS).fillna({"words": 0})


def rank_by_popularity(works: DataFrame) -> DataFrame:
    """Rank the display index by kudos in descending order, nulls first."""
    ranked = add_global_row_number(
        build_display_index(works), [F.desc_nulls_first("kudos"), F.asc("work_id")]
    )
    return ranked.select("rank", "work_id", *DISPLAY_COLUMNS)


def get_tag_cleaning_outcomes(tag_names: DataFrame, rules: TagRules) -> DataFrame:
    """Split each tag name into pieces and return the cleaning result for each piece."""
    pieces = spread(tag_names).select("id", F.posexplode(tag_pieces("name")))
    results = pieces.withColumn("result", clean_tag(F.col("col"), rules))
    return results.selectExpr("id AS tag_id", "pos + 1 AS piece", "result.*")


def _with_cleaned_tags(tables: Tables, rules: TagRules) -> DataFrame:
    links = join_links_to_tags(tables, cleaned=cleaned_tags("name", rules))
    works = _with_aggregated_lists(
        tables.works,
        links,
        tags=F.sort_array(F.collect_list(F.struct("name", "cleaned"))),
    )
    return works.withColumns(
        {"names": F.col("tags.name"), "cleaned": F.flatten("tags.cleaned")}
    )


def inspect_tags(tables: Tables, rules: TagRules) -> DataFrame:
    """Return each work's tags and tag counts before and after cleaning."""
    return _with_cleaned_tags(tables, rules).select(
        "work_id",
        "title",
        join_tag_names("names").alias("raw_tags"),
        F.size(F.flatten(F.transform("names", tag_pieces))).alias("raw_count"),
        F.concat_ws(" ", "cleaned").alias("cleaned_tags"),
        F.size("cleaned").alias("cleaned_count"),
    )


def build_embedding_texts(tables: Tables, rules: TagRules) -> DataFrame:
    """Return the encoder input `text` and the display columns for each stored work."""
    text = embedding_text(F.col("cleaned"), F.col("summary"))
    return _with_cleaned_tags(tables, rules).select(
        "work_id", text.alias("text"), *DISPLAY_COLUMNS
    )


def embedding_texts_from_corpus(corpus: DataFrame, rules: TagRules) -> DataFrame:
    """Build embedding texts from a DataFrame with the `build_corpus` schema, where `tags` is a single string."""
    text = embedding_text(cleaned_tags("tags", rules), F.col("summary"))
    return corpus.select("work_id", text.alias("text"), *DISPLAY_COLUMNS)


def documents(tables: Tables, rules: TagRules) -> DataFrame:
    """Return each work's model inputs and `tag_terms`, all terms of its tags including duplicates."""
    links = join_links_to_tags(tables, terms=tag_terms(cleaned_tags("name", rules)))
    works = spread(tables.works.select("work_id", *MODEL_INPUTS), "work_id")
    return _with_aggregated_lists(
        works, links, tag_terms=F.flatten(F.collect_list("terms"))
    )


def documents_from_records(records: DataFrame, rules: TagRules) -> DataFrame:
    """Add `tag_terms` to raw records, which store their tags inline."""
    cleaned = F.transform(
        F.array_distinct(parse_tag_names(records)),
        lambda name: cleaned_tags(name, rules),
    )
    return records.withColumn("tag_terms", tag_terms(F.flatten(cleaned)))


def find_duplicate_links(tables: Tables) -> DataFrame:
    """Return the `work_id` of each (work, tag name) pair that is linked more than once."""
    return (
        join_links_to_tags(tables)
        .groupBy("work_id", "name")
        .count()
        .where("count > 1")
        .select("work_id")
    )


def filter_by_work_ids(
    tables: Tables, ids: DataFrame, count: int | None = None
) -> Tables:
    """Filter the tables to the given works, their links and the linked tags.

    If `count` is known and small, the ids are pushed down to the scans so that other works are skipped.
    """
    work_ids = ids.select("work_id")
    use_pushdown = count is not None and count <= MAX_KEYS_IN_FILTER
    works, links = (
        (
            semi_join_keys(df, work_ids)
            if use_pushdown
            else df.join(work_ids, "work_id", "left_semi")
        )
        for df in (tables.works, tables.work_tags)
    )
    linked_tag_ids = links.selectExpr("tag_id AS id").distinct()
    return Tables(
        works, tables.tag_names.join(linked_tag_ids, "id", "left_semi"), links
    )
