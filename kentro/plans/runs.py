"""Settings and checkpointed initialization and fitting, shared by text and table runs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, count, lit, shiftright

from kentro.fit import Fit, validate_stopping_criteria
from kentro.functions.draws import DEFAULT_SEED
from kentro.functions.geometry import Axes
from kentro.model import Model
from kentro.operators.lloyd import fit_lloyd
from kentro.operators.sampling import validate_k
from kentro.operators.seeding import Seeds, extend_kmeanspp
from kentro.sources.run_folder import INIT, LLOYD, InputDigest, RunFolder

logger = logging.getLogger(__name__)

RANDOM_INIT = "kmeans"
KMEANSPP_INIT = "kmeans++"
ALGORITHMS = (RANDOM_INIT, KMEANSPP_INIT)

TEXT, TABLE = "text", "table"


class ChangedInputError(ValueError):
    """The input of a resumed run differs from the input that produced its saved models."""


@dataclass(frozen=True)
class RunSettings:
    """Run configuration. `k` and `algo` may be unknown for a run with no saved settings."""

    tol: float
    k: int | None = None
    algo: str | None = None
    seed: int = DEFAULT_SEED
    max_iter: int | None = None
    dim: int = 2
    strict: bool = False
    start: str | None = None
    owner: str | None = None
    power: float = 1
    source: str = TEXT

    def __post_init__(self):
        validate_stopping_criteria(self.tol, self.max_iter)
        if self.k is not None:
            validate_k(self.k)
        if self.algo not in (None, *ALGORITHMS):
            raise ValueError(
                f"algo must be one of {', '.join(ALGORITHMS)}, got {self.algo!r}"
            )

    @classmethod
    def merged(cls, saved: Mapping, **overrides) -> RunSettings:
        """Return the saved settings with any non-None overrides applied."""
        overrides = {
            name: value for name, value in overrides.items() if value is not None
        }
        for name in ("source", "k", "algo", "seed", "dim", "power"):
            if name in saved and overrides.get(name, saved[name]) != saved[name]:
                raise ValueError(
                    f"the run has {name}={saved[name]}, not {overrides[name]}"
                )
        if "tol" not in saved and "tol" not in overrides:
            raise ValueError("the run recorded no settings, so tol must be given")
        return cls(**{**saved, **overrides})

    @property
    def draws_by_distance(self) -> bool:
        return self.start is None and self.k is not None and self.algo != RANDOM_INIT

    def iterations_left(self, step: int) -> int | None:
        return None if self.max_iter is None else max(self.max_iter - step, 0)


class Points(NamedTuple):
    """Point coordinates, an optional duplicate-count column, and the ID hashed for sampling."""

    rows: DataFrame
    axes: Axes
    weight: str | None = None
    key: str | None = "point_id"

    def as_columns(self) -> tuple[DataFrame, Axes]:
        """Select only the coordinates, as top-level columns usable as grouping keys."""
        names = tuple(f"axis{i}" for i in range(len(self.axes)))
        return self.rows.selectExpr(*map("{} AS {}".format, self.axes, names)), names


def digest_aggregates(row_hash: Column) -> list[Column]:
    """Build the aggregate expressions for the `InputDigest` of rows with a non-null hash.

    Two identical rows cancel out in the XOR, but not in the sum. The sum uses only 20 bits of each
    hash, so it can cover 2**44 rows without overflowing.
    """
    aggregates = count(row_hash), bit_xor(row_hash), F.sum(shiftright(row_hash, 44))
    named_aggregates = zip(InputDigest._fields, aggregates, strict=True)
    return [
        coalesce(aggregate, lit(0)).alias(name) for name, aggregate in named_aggregates
    ]


def init_with_checkpoints(
    points: Points, folder: RunFolder, step: int, model: Model, settings: RunSettings
) -> Model:
    """Add k-means++ centroids, checkpointing each model with fewer than `k` from `step` onward."""

    def save_checkpoint(seeds: Seeds) -> None:
        if len(model) + len(seeds) < settings.k:
            folder.save_model(
                INIT, step + len(seeds) - 1, Model({**model, **seeds.model})
            )

    (df, axes, weight, key), init_args = points, (
        settings.k,
        settings.seed,
        settings.power,
    )
    new_seeds = extend_kmeanspp(
        df,
        model,
        *init_args,
        axes=axes,
        key=key,
        weight=weight,
        on_draw=save_checkpoint,
    )
    return Model({**model, **new_seeds.model})


def fit_with_checkpoints(
    points: Points,
    folder: RunFolder,
    step: int,
    initial_model: Model,
    settings: RunSettings,
) -> Fit:
    """Run Lloyd's algorithm from the model saved at `step`, checkpointing each iteration."""

    def save_checkpoint(fit: Fit) -> None:
        step_number = step + fit.n_iter
        last_step = fit.steps[-1]
        converged_tol = settings.tol if fit.converged else None
        folder.save_model(
            LLOYD, step_number, fit.model, converged_tol, last_step.clusters
        )
        logger.info("step %d: %d centroids moved", step_number, last_step.n_moved)

    (df, axes, weight, _), prev_clusters = points, folder.clusters(step)
    stopping_criteria = settings.tol, settings.iterations_left(step)
    return fit_lloyd(
        df,
        initial_model,
        *stopping_criteria,
        axes=axes,
        weight=weight,
        on_step=save_checkpoint,
        before=prev_clusters,
    )
