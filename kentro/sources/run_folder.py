"""Output folder layout for a clustering run.

    <output>/_settings.json                  run configuration
    <output>/centroids/phase=init/step=N     partial initial model with fewer than k centroids
    <output>/centroids/phase=lloyd/step=N    initial model at step 0, then one step per iteration
    <output>/model                           model produced by a single-stage job
    <output>/assignments                     labelled lines, or a labelled table as Parquet
    <output>/quarantine                      rejected lines, as Parquet
    <output>/abandoned                       output of earlier attempts, archived on restart

A folder is committed only once it contains `_SUCCESS`. Committed model folders are immutable.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import astuple
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from kentro.fit import Cluster, Fit, Step
from kentro.model import Model
from kentro.sources.folders import Folder
from kentro.sources.text import load_model, write_centroids

INIT = "init"
LLOYD = "lloyd"

# Name prefix of an empty marker file in a fit's last folder; the suffix is the tolerance it met.
CONVERGED_MARKER = "_CONVERGED_"
# Per-iteration metadata file with the size and fingerprint of each cluster.
_CLUSTERS_FILE = "_clusters.json"
# Per-model metadata file with the digest of the training input.
_INPUT_DIGEST_FILE = "_input.json"
SETTINGS_FILE = "_settings.json"
_RUN_SUBFOLDERS = {"centroids", "assignments", "quarantine", "abandoned"}


class InputDigest(NamedTuple):
    """The count of valid input lines or rows, plus two order-independent checksums."""

    n_lines: int
    parity: int
    total: int


EMPTY_INPUT_DIGEST = InputDigest(0, 0, 0)


class RunFolder:
    """Reads and writes a run's artifacts. Saved models are tagged with `digest`, if provided."""

    def __init__(
        self, spark: SparkSession, path: str, digest: InputDigest | None = None
    ):
        self.spark = spark
        self.digest = digest
        self.root = Folder(spark, path)
        self.assignments = self.root / "assignments"
        self.quarantine = self.root / "quarantine"
        self.model = self.root / "model"

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> RunFolder:
        """Create a new output folder; raises `FileExistsError` if it already exists."""
        Folder(spark, path).create()
        return cls(spark, path)

    def holds_only_a_run(self) -> bool:
        """Return whether the folder exists and contains only entries a full run would write."""
        return self.root.exists() and self.parts() <= _RUN_SUBFOLDERS

    def parts(self) -> set[str]:
        """Return the folder's entry names, excluding the settings file and its temporary files."""
        return {
            name for name in self.root.children() if not name.startswith(SETTINGS_FILE)
        }

    def save_settings(self, settings: Mapping) -> None:
        """Write the run's settings atomically."""
        self.root.publish_file(
            SETTINGS_FILE, json.dumps(settings, indent=2, default=np.generic.item)
        )

    def settings(self) -> dict:
        """Return the saved settings, or an empty dict if another program wrote the models."""
        return _read_metadata(self.root, SETTINGS_FILE)

    def model_folder(self, phase: str, step: int | str) -> Folder:
        return self._phase_folder(phase) / f"step={step}"

    def save_model(
        self,
        phase: str,
        step: int,
        model: Model,
        converged_tol: float | None = None,
        clusters: Mapping[int, Cluster] | None = None,
    ) -> None:
        """Save a step's model, archiving any incomplete attempt and recording any tolerance met."""
        folder = self.model_folder(phase, step)
        if folder.exists() and not folder.is_finished():
            self.set_aside(folder)
        metadata_files = {}
        if self.digest is not None:
            metadata_files[_INPUT_DIGEST_FILE] = json.dumps(self.digest._asdict())
        if clusters is not None:
            metadata_files[_CLUSTERS_FILE] = json.dumps(
                {i: astuple(cluster) for i, cluster in clusters.items()}
            )
        if converged_tol is not None:
            metadata_files[f"{CONVERGED_MARKER}{float(converged_tol)!r}"] = ""
        write_centroids(self.spark, model, folder.path, metadata_files)

    def clusters(self, step: int) -> dict[int, Cluster]:
        """Load an iteration's per-cluster statistics, if they were saved."""
        metadata = _read_metadata(self.model_folder(LLOYD, step), _CLUSTERS_FILE)
        return {
            int(i): Cluster(tuple(center), *rest)
            for i, (center, *rest) in metadata.items()
        }

    def load_fit(self, initial_model: Model, tol: float) -> Fit:
        """Load the iterations saved after `initial_model`, with convergence tolerance `tol`."""
        steps = []
        for step in range(1, max(self.finished_steps(LLOYD), default=0) + 1):
            if not (clusters := self.clusters(step)):
                raise FileNotFoundError(
                    f"no clusters in {self.model_folder(LLOYD, step).path}"
                )
            steps.append(
                Step(steps[-1].model if steps else initial_model, clusters, tol)
            )
        return Fit(initial_model, tuple(steps))

    def made_from(self, phase: str, step: int) -> InputDigest | None:
        """Return a saved model's input digest, or None if another program wrote the model."""
        metadata = _read_metadata(self.model_folder(phase, step), _INPUT_DIGEST_FILE)
        return InputDigest(**metadata) if metadata else None

    def load_model(
        self, phase: str, step: int, dim: int = 2, strict: bool = False
    ) -> Model:
        return load_model(self.spark, self.model_folder(phase, step).path, dim, strict)

    def finished_steps(self, phase: str) -> list[int]:
        """Return the committed steps of a phase in ascending order."""
        matches = (
            re.fullmatch(r"step=(-?\d+)", n)
            for n in self._phase_folder(phase).children()
        )
        steps = sorted(int(m[1]) for m in matches if m)
        return [step for step in steps if self.model_folder(phase, step).is_finished()]

    def has_converged(self, step: int, tol: float) -> bool:
        """Return whether `step` has a convergence marker with a tolerance of at most `tol`."""
        return any(
            name.startswith(CONVERGED_MARKER)
            and float(name.removeprefix(CONVERGED_MARKER)) <= tol
            for name in self.model_folder(LLOYD, step).children()
        )

    def set_aside(self, folder: Folder) -> None:
        """Archive an earlier attempt for inspection, freeing its path for a retry."""
        if folder.exists():
            name = folder.path.rsplit("/", 1)[-1].replace("=", "-")
            folder.move_to(self.root / "abandoned" / f"{name}-{uuid.uuid4().hex}")

    def _phase_folder(self, phase: str) -> Folder:
        return self.root / "centroids" / f"phase={phase}"


def _read_metadata(folder: Folder, name: str) -> dict:
    return json.loads(folder.read_file(name)) if (folder / name).exists() else {}
