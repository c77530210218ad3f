"""Enrichment jobs that fit and save additional models from the lexical model or the vectors."""

from pyspark.sql import DataFrame

from talekin.operators import latent, learning, themes
from talekin.plans.training import LexicalModel
from talekin.runtime import materialize, releasing_steps
from talekin.sources.store import VersionedStore, TableSpec

THEME_TABLES = {
    "members": TableSpec(themes.MEMBERS),
    "centres": TableSpec(themes.CENTRES),
}
LATENT_TABLES = {
    "directions": TableSpec(latent.COMPONENTS_SCHEMA),
    "vectors": TableSpec({"work_id": "bigint", "vector": "array<float>"}),
}
TAG_SUGGESTER_TABLES = {"profiles": TableSpec(learning.TAG_PROFILES)}
RATING_MODEL_TABLES = {
    "evidence": TableSpec(learning.RATING_EVIDENCE),
    "priors": TableSpec(learning.RATING_PRIORS),
}


@releasing_steps()
def assign_themes(points: DataFrame, root: str, count: int = 32) -> DataFrame:
    """Cluster the points, save the centres and the members, and return the members."""
    clusters = themes.find_themes(points, count)
    snapshot = VersionedStore(points.sparkSession, root, THEME_TABLES).replace(
        members=clusters.members, centres=clusters.centres
    )
    return snapshot.read("members")


def learn_latent_vectors(
    model: LexicalModel, root: str, dimensions: int = 32
) -> DataFrame:
    """Save the top SVD components of the lexical features and each work's projected vector; return the vectors."""
    spark = model.matrix.sparkSession
    components = latent.fit_svd_components(model.matrix, model.block_sizes, dimensions)
    snapshot = VersionedStore(spark, root, LATENT_TABLES).replace(
        directions=latent.components_to_dataframe(spark, model.block_sizes, components),
        vectors=latent.project(model.matrix, model.block_sizes, components),
    )
    return snapshot.read("vectors")


def suggest_tags(model: LexicalModel, root: str, count: int = 5) -> DataFrame:
    """Fit and save profiles that relate specific tag terms to summaries, and suggest terms for every summary."""
    num_works, _ = model.shape
    targets = learning.select_target_terms(model.tag_vocabulary, num_works)
    examples = materialize(learning.build_tag_examples(model.matrix, targets))
    store = VersionedStore(examples.sparkSession, root, TAG_SUGGESTER_TABLES)
    snapshot = store.replace(profiles=learning.fit_tag_profiles(examples, targets))
    return learning.suggest_tags(examples, snapshot.read("profiles"), count)


def predict_ratings(model: LexicalModel, root: str) -> DataFrame:
    """Train a rating classifier on tags and summaries, save it, and predict a rating for every work."""
    matrix = model.matrix
    labels = learning.build_rating_labels(model.display)
    snapshot = VersionedStore(matrix.sparkSession, root, RATING_MODEL_TABLES).replace(
        evidence=learning.fit_rating_weights(matrix, labels),
        priors=learning.fit_rating_priors(labels),
    )
    return learning.predict_ratings(
        matrix, labels, snapshot.read("evidence"), snapshot.read("priors")
    )
