"""Top-n similarity joins.

Scores are pruned to a local top-n in the task that computes them, so only a short list per seed and
batch is shuffled, never a row per pair.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from talekin.functions.arrays import (
    batches_to_tables,
    top_k_dense,
    top_k_sparse,
    slice_by_cost,
)
from talekin.functions.measures import SimilarityMeasure
from talekin.functions.vectors import rounded_score_desc
from talekin.operators.districts import Routed, compare_by_partition, listed_stops
from talekin.operators.ordering import top_per_group
from talekin.operators.tiles import JoinSide, apply_to_tiles
from talekin.runtime import collect_if_small, materialize, spread
from talekin.schemas import Columns, to_ddl, empty_frame
from talekin.settings import RANKING_DECIMALS, TOP_N

MAX_BROADCAST_SEEDS = 4_096
TILE_ROWS = 8_192
# With at least this many seeds, scoring a candidate costs more than shuffling it to an idle core.
SEEDS_WORTH_SPREADING = 512
SCORES_AT_A_TIME = 1 << 19


@dataclass(frozen=True)
class TopNSearch:
    """Finds each seed's `top_n` candidates by a similarity measure, breaking ties by lowest candidate id.

    Seeds have a `seed_id`, candidates an id in the column `match`, and both have the measure's columns.
    Extra seed columns are passed through and form part of the seed key; one named `top_n` lowers the
    limit for its seed. Results contain the seed key, `match`, the measure's outputs and a 1-based `rank`.

    `barred` lists pairs of `seed_id` and `match` to exclude. Seeds then need a `spare` column that
    counts their excluded pairs, so that each batch over-fetches enough candidates.
    """

    measure: SimilarityMeasure
    top_n: int = TOP_N
    match: str = "work_id"
    skip_self: bool = True
    barred: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.top_n < 1:
            raise ValueError("top_n must be at least 1")

    def exact(self, seeds: DataFrame, candidates: DataFrame) -> DataFrame:
        """Search all candidates: in one scan if the seeds are small enough to broadcast, otherwise in tiles."""
        collected_seeds = collect_seeds_if_small(seeds)
        if collected_seeds is not None:
            return self.for_few(collected_seeds, candidates)
        sides = materialize(seeds), self._needed(candidates)
        return self.within_cells(*(side.withColumn("cell", F.lit(0)) for side in sides))

    def for_few(self, seeds: pa.Table, candidates: DataFrame) -> DataFrame:
        """Broadcast the seeds and scan the candidates map-side. The caller must bound the size of `seeds`."""
        spark = candidates.sparkSession
        seed_types = _get_column_types(seeds)
        selector, columns = self._prepare(seed_types, dict(candidates.dtypes))
        if not seeds.num_rows:
            return empty_frame(spark, columns)
        broadcast_seeds = spark.sparkContext.broadcast(seeds)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches_to_tables(batches):
                yield from selector(broadcast_seeds.value, batch).to_batches()

        projected = self._needed(candidates)
        if seeds.num_rows >= SEEDS_WORTH_SPREADING:
            projected = spread(projected)
        return self._merge(
            projected.mapInArrow(search_partition, to_ddl(columns)), selector.carried
        )

    def among_few(self, seeds: DataFrame, candidates: pa.Table) -> DataFrame:
        """Broadcast the candidates to score without a shuffle. The caller must bound the size of `candidates`."""
        spark = seeds.sparkSession
        selector, columns = self._prepare(
            dict(seeds.dtypes), _get_column_types(candidates)
        )
        if not candidates.num_rows:
            return empty_frame(spark, columns)
        broadcast_candidates = spark.sparkContext.broadcast(candidates)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches_to_tables(batches):
                yield from selector(batch, broadcast_candidates.value).to_batches()

        results = seeds.mapInArrow(search_partition, to_ddl(columns))
        return (
            results if self.barred is None else self._merge(results, selector.carried)
        )

    def among_slices(self, seeds: DataFrame, slices: Iterable[pa.Table]) -> DataFrame:
        """Broadcast the candidates one bounded slice at a time. Only the partial top-n results are shuffled."""
        partial_results = [
            materialize(self.among_few(seeds, candidates)) for candidates in slices
        ]
        passthrough_columns = tuple(
            name for name in seeds.columns if name not in self.measure.columns
        )
        return self._merge(
            reduce(DataFrame.union, partial_results), passthrough_columns
        )

    def within_cells(
        self, seeds: DataFrame, candidates: DataFrame, per_tile: int | None = None
    ) -> DataFrame:
        """Search only the candidates in a seed's `cell`. A seed may appear in several cells, with one row for each.

        `per_tile` lowers the number of candidates that a task holds, for large candidate rows.
        """
        selector, columns = self._prepare(dict(seeds.dtypes), dict(candidates.dtypes))
        sides = JoinSide(seeds, "seed_id", TILE_ROWS), JoinSide(
            candidates, self.match, per_tile or TILE_ROWS
        )
        return self._merge(
            apply_to_tiles(*sides, selector, to_ddl(columns)), selector.carried
        )

    def along_routes(
        self, seeds: Sequence[Routed], candidates: Routed, candidates_per_task: int
    ) -> DataFrame:
        """Search the candidates in the cells that each seed probes.

        Consecutive cells totalling about `candidates_per_task` share a task, and a seed is shuffled there once, however
        many of them it probes. Seeds that would fan out to many tasks stay in one, which reads their cells.
        """
        selector, columns = self._prepare(
            dict(seeds[0].rows.drop("stops").dtypes), dict(candidates.rows.dtypes)
        )
        partial_results = compare_by_partition(
            seeds,
            candidates,
            self.match,
            candidates_per_task,
            selector.cell_by_cell,
            to_ddl(columns),
        )
        return self._merge(partial_results, selector.carried)

    def _needed(self, candidates: DataFrame) -> DataFrame:
        return candidates.select(self.match, *self.measure.columns)

    def _prepare(
        self, seeds: Columns, candidates: Columns
    ) -> tuple["_Picker", Columns]:
        """Return the top-n selector that runs in each task, and its output schema."""
        passthrough_columns = {
            name: dtype
            for name, dtype in seeds.items()
            if name not in ("cell", *self.measure.columns)
        }
        score_columns = dict.fromkeys(self.measure.outputs, "double")
        selector = _Picker(
            self.measure,
            self.top_n,
            self.match,
            self.skip_self,
            tuple(passthrough_columns),
        )
        return selector, passthrough_columns | {
            self.match: candidates[self.match]
        } | score_columns | {"rank": "int"}

    def _merge(self, partial_results: DataFrame, seed: tuple[str, ...]) -> DataFrame:
        if self.barred is not None:
            partial_results = partial_results.join(
                self.barred, ["seed_id", self.match], "left_anti"
            )
        ranked = top_per_group(
            partial_results,
            seed,
            [rounded_score_desc(self.measure.outputs[0]), self.match],
            self.top_n,
        )
        return ranked.where("rank <= top_n") if "top_n" in seed else ranked


def collect_seeds_if_small(seeds: DataFrame) -> pa.Table | None:
    """Collect the seeds if their row count and size allow a broadcast, otherwise return None."""
    return collect_if_small(seeds, MAX_BROADCAST_SEEDS)


def _get_column_types(table: pa.Table) -> Columns:
    return {
        field.name: field.dataType.simpleString()
        for field in from_arrow_schema(table.schema)
    }


def _iter_probed_cells(
    seeds: pa.Table, candidates: Iterable[pa.Table]
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """For each probed cell in each candidate chunk, yield the row indices of its probing seeds and its candidates."""
    seed_idx, probed_cells = listed_stops(seeds)
    cell_order = np.argsort(probed_cells, kind="stable")
    seed_idx = seed_idx[cell_order]
    probed_cells = probed_cells[cell_order]
    for chunk in candidates:
        candidate_idx, candidate_cells = listed_stops(chunk)
        for cell in np.unique(candidate_cells):
            start, stop = np.searchsorted(probed_cells, [cell, cell + 1])
            if stop > start:
                yield seed_idx[start:stop], chunk.take(
                    candidate_idx[candidate_cells == cell]
                )


@dataclass(frozen=True)
class _Picker:
    """Selects the top-n within a task, scoring one batch of seeds against one batch of candidates."""

    measure: SimilarityMeasure
    top_n: int
    match: str
    skip_self: bool
    carried: tuple[str, ...]

    def __call__(self, seeds: pa.Table, candidates: pa.Table) -> pa.Table:
        ids = candidates[self.match].combine_chunks()
        score_fn = self.measure.against(candidates)
        tie_breaker = pc.rank(ids).to_numpy() - 1
        self_idx = (
            pc.index_in(seeds["seed_id"], ids).fill_null(-1).to_numpy()
            if self.skip_self
            else None
        )
        limits = self._wanted(seeds)

        results = []
        for span in slice_by_cost(np.full(seeds.num_rows, len(ids)), SCORES_AT_A_TIME):
            scores = score_fn(seeds[span])
            if self.skip_self:
                span_self_idx = self_idx[span]
                scores[0][
                    span_self_idx >= 0, span_self_idx[span_self_idx >= 0]
                ] = -np.inf
            seed_idx, candidate_idx, ranks = top_k_dense(
                scores[0], tie_breaker, limits[span]
            )
            results.append(
                (
                    seed_idx + span.start,
                    candidate_idx,
                    ranks,
                    *(matrix[seed_idx, candidate_idx] for matrix in scores),
                )
            )
        seed_idx, candidate_idx, ranks, *scores = map(np.concatenate, zip(*results))
        pairs = {name: seeds[name].take(seed_idx) for name in self.carried} | {
            self.match: ids.take(candidate_idx)
        }
        return pa.table(
            pairs | dict(zip(self.measure.outputs, scores)) | {"rank": ranks}
        )

    def cell_by_cell(self, seeds: pa.Table, candidates: Iterable[pa.Table]) -> pa.Table:
        """Return each seed's top candidates across the cells listed in its `stops`.

        Partial results are merged incrementally, so memory use does not grow with the number of cells.
        """
        indexed_seeds = seeds.drop_columns(["stops"]).append_column(
            "_row", pa.array(np.arange(seeds.num_rows))
        )
        selector = replace(self, carried=(*self.carried, "_row"))
        limits = self._wanted(seeds)
        # Candidates scoring below this can no longer enter a seed's top-n, even on a tie.
        min_scores = np.full(seeds.num_rows, -np.inf)

        def merge_results(partial_results: list[pa.Table]) -> pa.Table:
            combined = pa.concat_tables(partial_results)
            seed_idx, scores, ids = (
                combined[name].to_numpy()
                for name in ("_row", self.measure.outputs[0], self.match)
            )
            top_idx, ranks = top_k_sparse(seed_idx, scores, ids, limits)
            cutoff_idx = top_idx[ranks == limits[seed_idx[top_idx]]]
            min_scores[seed_idx[cutoff_idx]] = (
                scores[cutoff_idx] - 2 * 10.0**-RANKING_DECIMALS
            )
            return (
                combined.drop_columns(["rank"])
                .take(top_idx)
                .append_column("rank", pa.array(ranks))
            )

        partial_results, buffered_rows, max_buffered_rows = [], 0, limits.sum()
        for cell_seed_idx, cell_candidates in _iter_probed_cells(seeds, candidates):
            results = selector(indexed_seeds.take(cell_seed_idx), cell_candidates)
            partial_results.append(
                results.filter(
                    results[self.measure.outputs[0]].to_numpy()
                    >= min_scores[results["_row"].to_numpy()]
                )
            )
            buffered_rows += partial_results[-1].num_rows
            if buffered_rows > max_buffered_rows:
                partial_results, buffered_rows = [merge_results(partial_results)], 0
        return (
            merge_results(partial_results).drop_columns(["_row"])
            if partial_results
            else pa.table({})
        )

    def _wanted(self, seeds: pa.Table) -> np.ndarray:
        limits = np.full(seeds.num_rows, self.top_n)
        if "top_n" in self.carried:
            limits = np.minimum(limits, seeds["top_n"].to_numpy())
        if "spare" in self.carried:
            limits += seeds["spare"].to_numpy()
        return limits
