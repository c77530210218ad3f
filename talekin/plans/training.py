"""Train, save and load the lexical model."""

import logging
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from talekin.functions.measures import LexicalSimilarity
from talekin.functions.metadata import METADATA_TERMS
from talekin.operators import corpus, features
from talekin.operators.recommendations import lexical_scores
from talekin.plans.recommenders import Recommender
from talekin.runtime import run_concurrently, materialize, releasing_steps
from talekin.schemas import DISPLAY_COLUMNS
from talekin.settings import ModelSettings
from talekin.sources.store import VersionedStore, TableSpec, Version
from talekin.sources.tables import Tables

log = logging.getLogger(__name__)

MODEL_TABLES = {
    "tag_vocabulary": TableSpec(features.VOCABULARY),
    "summary_vocabulary": TableSpec(features.VOCABULARY | {"idf": "double"}),
    "matrix": TableSpec(features.MATRIX),
    "display": TableSpec({"work_id": "bigint", **DISPLAY_COLUMNS}),
}


@dataclass(frozen=True)
class LexicalModel:
    """A saved model: the tag and summary vocabularies, feature matrix, display index and training settings."""

    version: Version

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "LexicalModel":
        version = VersionedStore(spark, root, MODEL_TABLES).latest()
        if "settings" not in version.notes:
            raise FileNotFoundError(f"no training has finished at {root}")
        return cls(version)

    @cached_property
    def settings(self) -> ModelSettings:
        return ModelSettings.from_json(self.version.notes["settings"])

    @cached_property
    def tag_vocabulary(self) -> DataFrame:
        return self.version.read("tag_vocabulary")

    @cached_property
    def vocabulary(self) -> DataFrame:
        return features.union_vocabularies(
            self.tag_vocabulary, self.version.read("summary_vocabulary")
        )

    @cached_property
    def _collected_vocabularies(self) -> features.Vocabularies:
        vocabulary_dfs = self.tag_vocabulary, self.version.read("summary_vocabulary")
        return features.Vocabularies(*map(features.collect_vocabulary, vocabulary_dfs))

    @cached_property
    def matrix(self) -> DataFrame:
        return self.version.read("matrix")

    @cached_property
    def display(self) -> DataFrame:
        return self.version.read("display")

    @property
    def block_sizes(self) -> tuple[int, ...]:
        return tuple(self.version.notes["block_sizes"])

    @property
    def shape(self) -> tuple[int, int]:
        """The feature matrix shape: (number of works, number of features)."""
        return self.version.notes["works"], sum(self.block_sizes)

    @property
    def recommender(self) -> Recommender:
        return Recommender(
            LexicalSimilarity(),
            self.matrix,
            self.display,
            "a work enters the model when it is trained again",
        )

    def features(self) -> DataFrame:
        """Return the feature matrix in long format, with one row per work, block and term."""
        return features.to_named_features(self.matrix, self.vocabulary)

    def transform(self, records: DataFrame) -> DataFrame:
        """Vectorize raw records using the saved vocabularies and IDF weights, without refitting the model."""
        documents = corpus.documents_from_records(records, self.settings.tag_rules)
        return features.vectorize(
            documents, self._collected_vocabularies, self.settings.weights
        )

    def scores(self, work_id: int) -> DataFrame:
        """Return every work's similarity to `work_id`, including the work itself and zero scores."""
        scored = lexical_scores(self.recommender.seed(work_id), self.matrix)
        return scored.selectExpr(f"{int(work_id)}L AS seed_id", "*")


@releasing_steps()
def train(
    tables: Tables, root: str, settings: ModelSettings = ModelSettings()
) -> LexicalModel:
    """Fit the model on all stored works and publish it under `root`, replacing any existing model."""
    spark = tables.works.sparkSession
    draft = VersionedStore(spark, root, MODEL_TABLES).create().edit()

    def save_vocabulary(name: str, vocabulary: DataFrame) -> pa.Table:
        return features.collect_vocabulary(draft.replace(name, vocabulary))

    def build_documents_and_fit_tags() -> tuple[DataFrame, pa.Table]:
        corpus_documents = materialize(corpus.documents(tables, settings.tag_rules))
        return corpus_documents, save_vocabulary(
            "tag_vocabulary", features.fit_tag_vocabulary(corpus_documents, settings)
        )

    (documents, tag_terms), summary_terms, work_count = run_concurrently(
        spark,
        build_documents_and_fit_tags,
        lambda: save_vocabulary(
            "summary_vocabulary",
            features.fit_summary_vocabulary(tables.works, settings),
        ),
        lambda: draft.replace(
            "display", corpus.build_display_index(tables.works)
        ).count(),
    )
    vocabularies = features.Vocabularies(tag_terms, summary_terms)
    draft.replace(
        "matrix", features.vectorize(documents, vocabularies, settings.weights)
    )
    draft.publish(
        settings=settings.to_json(),
        works=work_count,
        block_sizes=[*map(len, vocabularies), len(METADATA_TERMS)],
    )
    model = LexicalModel.load(spark, root)
    log.info("model of %d works by %d features saved", *model.shape)
    return model
