"""Job settings and their defaults."""

from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

VECTOR_DIMENSIONS = 384
TOP_N = 10
MAX_VOCABULARY = 500_000

# Rank scores at 9 decimal places so that floating-point summation order cannot break ties; display them at 4.
RANKING_DECIMALS = 9
DISPLAY_DECIMALS = 4


@dataclass(frozen=True)
class IntakeSettings:
    """Catalog selection criteria for a weekly ingestion run. A `cap` of None selects every candidate."""

    run_time: datetime
    pairing: str
    language: str = "English"
    refresh_age: timedelta = timedelta(days=7)
    cap: int | None = 5_000

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")
        if self.cap is not None and self.cap < 0:
            raise ValueError("cap cannot be negative")

    @property
    def fresh_after(self) -> datetime:
        """The freshness cutoff. Writes strictly after this timestamp count as fresh."""
        return self.run_time - self.refresh_age


class CastMember(NamedTuple):
    """A story character. `drop_alone` marks main characters, whose name alone is uninformative as a tag."""

    first_name: str
    surname: str
    drop_alone: bool


@dataclass(frozen=True)
class TagRules:
    """Tag cleaning rules: character names to remove, and length limits that filter out sentences and fragments."""

    cast: tuple[CastMember, ...] = ()
    max_words: int = 6
    min_characters: int = 3


class BlockWeights(NamedTuple):
    """Norms of the three feature blocks. Both works in a pair are scaled, so each weight is squared in the score."""

    tags: float = 3.0
    summary: float = 1.0
    meta: float = 2.0


FEATURE_BLOCKS = BlockWeights._fields


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters of the lexical model. The two vocabulary limits also bound the size of its broadcasts."""

    tag_rules: TagRules = TagRules()
    max_tag_terms: int = 10_000
    max_summary_terms: int = 15_000
    min_works: int = 2
    weights: BlockWeights = BlockWeights()

    def __post_init__(self) -> None:
        if not all(
            0 <= limit <= MAX_VOCABULARY
            for limit in (self.max_tag_terms, self.max_summary_terms)
        ):
            raise ValueError(f"a vocabulary holds between 0 and {MAX_VOCABULARY} terms")
        if min(self.weights) < 0:
            raise ValueError("block weights cannot be negative")

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> "ModelSettings":
        cast = tuple(CastMember(*member) for member in data["tag_rules"]["cast"])
        rules = TagRules(**data["tag_rules"] | {"cast": cast})
        return cls(
            **data | {"tag_rules": rules, "weights": BlockWeights(*data["weights"])}
        )


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the approximate nearest neighbor index.

    `recall` is the target fraction of true neighbors; the index measures how many cells to probe to reach it.
    If `cell_size` is unset, it is derived from the number of points. Each level's centroids are initialized
    from a sample, then refined in `passes` iterations over all points.
    """

    recall: float = 0.9
    cell_size: int | None = None
    fanout: int = 1_024
    trial_seeds: int = 256
    passes: int = 2
