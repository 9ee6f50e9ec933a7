"""The rows that models learn from, and the description of one fit on them.

Every row belongs to a *part*, a small whole number. A fit trains on some parts and is validated on others,
so hold-out sets, folds and learning curves all use one stored copy of the rows.
"""

from __future__ import annotations

import math
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import wraps
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvion.columns import MODEL_FEATURES, STATION_RATE
from pluvion.functions.arrays import (
    matrix_to_list_array,
    flatten_list_array,
    take_unchecked,
)
from pluvion.functions.sql import (
    aggregate,
    with_columns,
    double,
    window_clause,
    select_exprs,
)
from pluvion.models.base import Model
from pluvion.operators.distribution import bin_edges_from_counts
from pluvion.operators.encoding import StationRates
from pluvion.operators.lookup import Lookup
from pluvion.operators.splits import SEED, random_key_expr
from pluvion.session import materialize, configure_worker_environment

# Every tree, on any number of rows, chooses its splits among this many bins per feature.
N_BINS = 128

MAX_TASK_ROWS = 20_000_000
ARROW_BATCHES_PER_CHUNK = 4
ROWS_PER_BATCH = 40_000

RAIN, TEMPERATURE = "label", "max_temp"

_PACKED_SCHEMA = "arrow_stream binary"


class Subset(NamedTuple):
    """The parts that a fit trains on and those it is validated on."""

    train: tuple[int, ...]
    validate: tuple[int, ...] = ()


@dataclass(frozen=True)
class Settings:
    """Everything that can be chosen about a fit. Each learner reads the settings that apply to it."""

    target: str = RAIN
    excluded: tuple[str, ...] = ()
    # The weight of a wet row against a dry one; without it both classes get the same total weight.
    wet_weight: float | None = None
    c_value: float = 1.0
    n_trees: int = 1
    max_depth: int = 10
    min_leaf: int = 1
    # Whether each tree of a forest draws its rows with replacement.
    bootstrap: bool = False
    learning_rate: float = 1.0
    row_share: float = 1.0
    feature_share: float = 1.0


class Fit(NamedTuple):
    """One model to be trained."""

    subset: Subset
    settings: Settings


class Batch(NamedTuple):
    """Some rows inside a task. ``x`` has a row for each feature, and ``draw`` is a row's own random number."""

    part: np.ndarray
    label: np.ndarray
    max_temp: np.ndarray
    draw: np.ndarray
    x: np.ndarray


class FeatureLayout(NamedTuple):
    """Where ``x`` keeps the features. A refitted station rate comes last, in one version for each subset."""

    features: tuple[str, ...]
    subsets: tuple[Subset, ...]
    refits_rates: bool

    @property
    def width(self) -> int:
        return int(self.columns(self.subsets[-1])[-1]) + 1

    def columns(self, subset: Subset) -> np.ndarray:
        """The places of the features as the subset's fits see them."""
        columns = np.arange(len(self.features))
        if self.refits_rates:
            columns[-1] += self.subsets.index(subset)
        return columns

    def select(self, batch: Batch, subset: Subset, parts: Sequence[int]) -> Batch:
        """The batch's rows in some parts, with the subset's features."""
        rows = np.flatnonzero(np.isin(batch.part, parts))
        return Batch(
            *(
                take_unchecked(values, rows)
                for values in batch._replace(x=batch.x[self.columns(subset)])
            )
        )

    def usable(self, settings: Settings) -> np.ndarray:
        """The places of the features that a fit may use."""
        return np.array(
            [
                place
                for place, name in enumerate(self.features)
                if name not in settings.excluded
            ]
        )


class Trained(Protocol):
    """The outcome of training on one subset; it may serve several fits."""

    subset: Subset
    fits: Sequence[Fit]

    def predictions(self, x: np.ndarray) -> Iterator[tuple[Fit, np.ndarray]]:
        """Each fit's predictions for features taken from the rows that it was trained on."""

    def model(self, fit: Fit) -> Model:
        """One fit as a model that scores ordinary rows."""


class Wave(NamedTuple):
    """Fits that were trained together, and the rows they were trained on, which ``read_batches`` can read."""

    rows: DataFrame
    trained: Sequence[Trained]


Trainer = Callable[["Examples", Sequence[Fit]], Iterator[Wave]]


def _computed_once(compute: Callable) -> property:
    """A lazy attribute that learners running side by side wait for instead of computing it again."""

    @wraps(compute)
    def get(self: Examples):
        with self._locks.setdefault(compute.__name__, threading.Lock()):
            if compute.__name__ not in self._computed:
                self._computed[compute.__name__] = compute(self)
            return self._computed[compute.__name__]

    return property(get)


class Examples:
    """Rows with ``obs_id``, ``station``, ``part``, both targets and the features, ready for training.

    Station rates are fitted anew on each subset's training parts, so no label reaches a fit that is validated
    on it. The rows are read a few times, so costly ones should be materialized. Use as a context manager, which
    gives the cache back.
    """

    def __init__(
        self,
        rows: DataFrame,
        subsets: Sequence[Subset],
        features: Sequence[str] = MODEL_FEATURES,
        seed: int = SEED,
        vector: str | None = None,
    ):
        """``vector`` is the formula of an array that holds all features ready for use; nothing is then refitted."""
        self._vector = vector
        self.rows, self.seed = rows, seed
        refits_rates = vector is None and features[-1] == STATION_RATE
        self.layout = FeatureLayout(
            tuple(features), tuple(dict.fromkeys(subsets)), refits_rates
        )
        self._own_features = [name for name in features if name != STATION_RATE]
        self._parts = aggregate(
            rows, ["part"], n_rows="count(*)", n_wet="sum(label)"
        ).collect()
        self.n_rows = sum(part.n_rows for part in self._parts)
        self.n_tasks = get_num_tasks(self.n_rows)
        self._computed, self._locks = {}, {}
        # Linear fits start from the last solution found for their subset and target.
        self.solutions: dict[tuple, np.ndarray] = {}

    def __enter__(self) -> Examples:
        return self

    def __exit__(self, *_) -> None:
        if "binned" in self._computed:
            self.binned.unpersist()

    def size(self, parts: Sequence[int]) -> tuple[int, int]:
        """How many rows some parts hold, and how many of those are wet."""
        chosen = [part for part in self._parts if part.part in parts]
        return sum(part.n_rows for part in chosen), sum(part.n_wet for part in chosen)

    def class_weights(self, fit: Fit) -> np.ndarray:
        """The weights of a dry and of a wet row."""
        n_rows, n_wet = self.size(fit.subset.train)
        if fit.settings.target != RAIN or n_wet in (0, n_rows):
            return np.ones(2)
        if fit.settings.wet_weight is not None:
            return np.array([1.0, fit.settings.wet_weight])
        return n_rows / (2 * np.array([n_rows - n_wet, n_wet]))

    def station_rates(self, subset: Subset) -> StationRates | None:
        """The rates that the subset's fits were trained with, if the station rate is a feature."""
        return (
            StationRates.fit(self.rows.filter(in_parts_expr(subset.train)))
            if self.layout.refits_rates
            else None
        )

    def sample(self, share: float) -> DataFrame:
        """A share of the rows in ``batches``, chosen by each row's own draw."""

        def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _unpack_batches(batches):
                if len(
                    own := table.filter(
                        table["draw"].to_numpy().view(np.uint64) < share * 2.0**64
                    )
                ):
                    yield _serialize_table(own)

        return materialize(self.batches.mapInArrow(drawn, _PACKED_SCHEMA)).coalesce(
            get_num_tasks(int(share * self.n_rows))
        )

    @_computed_once
    def batches(self) -> DataFrame:
        """The examples, ``packed`` where they lie, for learners that only add up over the rows."""
        return materialize(pack_batches(self._batch_columns())).coalesce(self.n_tasks)

    @_computed_once
    def binned(self) -> DataFrame:
        """The ``batches`` with each feature's bin number in ``x``, which is all that a tree needs."""
        edges = self.edges

        def with_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _unpack_batches(batches):
                bins = [
                    np.searchsorted(*own, "right")
                    for own in zip(edges, _to_feature_matrix(table), strict=True)
                ]
                yield _serialize_table(
                    table.drop_columns("x").append_column(
                        "x", matrix_to_list_array(np.array(bins, np.int8).T)
                    )
                )

        return self.batches.mapInArrow(with_bins, _PACKED_SCHEMA).persist()

    @_computed_once
    def edges(self) -> np.ndarray:
        """For each place in ``x``, the thresholds between bins with about equally many training rows."""
        trained_on = sorted(
            {part for subset in self.layout.subsets for part in subset.train}
        )
        places = range(self.layout.width)

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _unpack_batches(batches):
                is_known = (
                    table["x"]
                    .combine_chunks()
                    .flatten()
                    .is_valid()
                    .to_numpy(False)
                    .reshape(len(table), -1)
                )
                is_trained_on = np.isin(table["part"].to_numpy(), trained_on)
                for place, values in enumerate(_to_feature_matrix(table)):
                    numbers, counts = np.unique(
                        values[is_trained_on & is_known[:, place]], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "field": np.full(len(numbers), place),
                            "number": numbers.astype(np.float64),
                            "n": counts,
                        }
                    )

        by_batch = self.batches.mapInArrow(
            counted, "field bigint, number double, n bigint"
        )
        counts = aggregate(by_batch, ["field", "number"], n="sum(n)")
        edges = np.full((len(places), N_BINS - 1), np.inf)
        for place, limits in bin_edges_from_counts(counts, places, N_BINS).items():
            edges[place, : len(limits)] = np.nextafter(limits, np.inf)
        return edges

    @_computed_once
    def scaling(self) -> dict[Subset, tuple[np.ndarray, np.ndarray]]:
        """For each subset, the mean and population deviation (1 for a constant) of its training rows."""
        by_batch = self.batches.mapInArrow(
            _moments, "part bigint, place bigint, n bigint, own double, squares double"
        )
        alike = window_clause(["part", "place"])
        centered = with_columns(
            by_batch, center=f"sum(n * own) {alike} / sum(n) {alike}"
        )
        figures = {
            "n": "sum(n)",
            "mean": "max(center)",
            "variance": "sum(squares + n * pow(own - center, 2)) / sum(n)",
        }
        by_part = aggregate(centered, ["part", "place"], **figures).toArrow()
        by_part = by_part.sort_by([("part", "ascending"), ("place", "ascending")])
        parts, _, sizes, means, variances = (
            own.to_numpy().reshape(-1, self.layout.width) for own in by_part.columns
        )
        scaling = {}
        for subset in self.layout.subsets:
            shares = (
                np.isin(parts[:, 0], subset.train)
                * sizes[:, 0]
                / max(self.size(subset.train)[0], 1)
            )
            center = shares @ means
            columns = self.layout.columns(subset)
            deviation = np.sqrt(shares @ (variances + (means - center) ** 2))
            scaling[subset] = (
                center[columns],
                np.where(deviation > 1e-12 * np.abs(center), deviation, 1.0)[columns],
            )
        return scaling

    def _batch_columns(self) -> DataFrame:
        """The columns of a ``Batch``. Grouped by station within each task, several rates compress to very little."""
        if not self.n_rows:
            raise ValueError("There are no rows to train on")
        configure_worker_environment()
        x = (
            self._vector
            or f"CAST(array({', '.join(self._own_features)}) AS array<double>)"
        )
        rows = select_exprs(
            self.rows,
            "obs_id",
            "station",
            "CAST(part AS SMALLINT) AS part",
            RAIN,
            TEMPERATURE,
            x=x,
        )
        if self.layout.refits_rates:
            rows = self._with_rates(
                rows.sortWithinPartitions(F.hash("station"))
                if self.layout.subsets[1:]
                else rows
            )
        return select_exprs(
            rows,
            "part",
            TEMPERATURE,
            "x",
            label="CAST(label AS TINYINT)",
            draw=random_key_expr(self.seed + 1),
        )

    def _with_rates(self, rows: DataFrame) -> DataFrame:
        """Extend ``x`` by the station's rate in each subset's training parts, or else their overall rate."""
        own, filled = [], []
        for place, subset in enumerate(self.layout.subsets):
            n_train, n_wet = self.size(subset.train)
            own.append(f"avg(IF({in_parts_expr(subset.train)}, label, NULL))")
            filled.append(
                f"coalesce(rates[{place}], {double(n_wet / max(n_train, 1))})"
            )
        rates = Lookup(
            aggregate(self.rows, ["station"], rates=f"array({', '.join(own)})"),
            ["station"],
        )
        return with_columns(
            rates.attach(rows), x=f"concat(x, array({', '.join(filled)}))"
        )


def in_parts_expr(parts: Sequence[int]) -> str:
    """Whether a row lies in one of the parts."""
    return f"part IN ({', '.join(map(str, parts))})" if parts else "false"


def get_num_tasks(n_rows: int) -> int:
    """How many tasks share the rows. It does not depend on the cluster, so neither does any model."""
    return max(
        2 ** (max(n_rows // 5000, 2).bit_length() // 2),
        math.ceil(n_rows / MAX_TASK_ROWS),
    )


def pack_batches(rows: DataFrame) -> DataFrame:
    """The rows as compressed Arrow batches, one in each row.

    Overlapping histories and the many versions of a station rate then take little room, and the passes of a fit
    hand whole batches to their tasks instead of converting every value again.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_serialize_table(pa.Table.from_batches([batch])) for batch in batches)

    return rows.mapInArrow(pack, _PACKED_SCHEMA)


def read_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int = ROWS_PER_BATCH
) -> Iterator[Batch]:
    """A task's ``packed`` examples, such as those of ``Examples.batches`` or ``Examples.binned``."""
    for table in _unpack_batches(batches, n_rows):
        yield Batch(
            *(table[name].to_numpy() for name in Batch._fields[:-1]),
            _to_feature_matrix(table),
        )


def group_fits_ignoring(fits: Sequence[Fit], *settings: str) -> Iterable[list[Fit]]:
    """The fits in groups that differ only in the named settings."""
    groups = defaultdict(list)
    for fit in fits:
        groups[fit.subset, replace(fit.settings, **dict.fromkeys(settings))].append(fit)
    return groups.values()


def _serialize_table(table: pa.Table) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return pa.record_batch({"arrow_stream": [sink.getvalue().to_pybytes()]})


def _unpack_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int = ROWS_PER_BATCH
) -> Iterator[pa.Table]:
    """Packed rows as tables, small ones joined until they hold ``n_rows``."""
    tables = []
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for stream in (stream for batch in batches for stream in batch["arrow_stream"]):
        tables.append(
            pa.ipc.open_stream(stream.as_buffer(), options=options).read_all()
        )
        if sum(map(len, tables)) >= n_rows:
            yield pa.concat_tables(tables)
            tables = []
    if tables:
        yield pa.concat_tables(tables)


def _to_feature_matrix(table: pa.Table) -> np.ndarray:
    return np.ascontiguousarray(
        flatten_list_array(table["x"]).reshape(len(table), -1).T
    )


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, part and place in ``x``: the number of values, their own mean and the squared deviations from it."""
    for batch in read_batches(batches):
        parts, sizes = np.unique(batch.part.astype(np.int64), return_counts=True)
        x, starts = (
            batch.x.take(batch.part.argsort(stable=True), axis=1),
            np.cumsum(sizes) - sizes,
        )
        means = np.add.reduceat(x, starts, axis=1, dtype=np.float64) / sizes
        squares = [
            np.add.reduceat((own - mean.repeat(sizes)) ** 2, starts)
            for own, mean in zip(x, means, strict=True)
        ]
        columns = np.broadcast_arrays(
            parts, np.arange(len(x))[:, None], sizes, means, squares
        )
        yield pa.record_batch(
            [own.ravel() for own in columns],
            names=["part", "place", "n", "own", "squares"],
        )
