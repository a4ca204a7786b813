"""Manifest-based versioning for publishing outputs atomically.

Spark's overwrite mode deletes the old output before writing the new one, so a run that fails
partway leaves nothing to read. Instead, each write goes to a new version folder and is committed
by a small manifest, written last, that lists the folders in that version:

    statement/table_version=00000001/part-....parquet
    statement/table_version=00000002/part-....parquet
    statement/_manifests/00000002.run.json

Each output supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from covermill.errors import MissingInputError
from covermill.sources.files import Folder

VERSION_COLUMN = "table_version"
_MANIFESTS = "_manifests"


@dataclass(frozen=True)
class Manifest:
    """A version's data folders (relative to the output root, oldest first), schema and layout."""

    folders: list[str]
    schema: dict[str, str] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    csv: bool = False
    batch: str | None = None
    cluster_by: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    buckets: int = 1


class VersionStore:
    """Manages the version folders and manifests under one output path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.root = Folder(spark, path)

    def path(self, folder: str) -> str:
        """Return the full path of a folder listed in a manifest."""
        return f"{self.root.path}/{folder}"

    def next_folder(self) -> str:
        """Return the next version folder name, skipping any used by uncommitted writes."""
        last_folder = self.root.last_name(f"{VERSION_COLUMN}=*")
        last_manifest = self._last_manifest()
        max_version = max(
            _parse_version_number(last_folder) if last_folder else 0,
            int(last_manifest.partition(".")[0]) if last_manifest else 0,
        )
        return f"{VERSION_COLUMN}={max_version + 1:08d}"

    def publish(self, folder: str, manifest: Manifest) -> None:
        """Commit `manifest` as the current version. `folder` must already be fully written."""
        name = f"{_MANIFESTS}/{_parse_version_number(folder):08d}.{_hash_batch_name(manifest.batch)}.json"
        self.root.create_text(name, json.dumps(asdict(manifest), indent=1))

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._last_manifest() is not None

    def has(self, batch: str | None) -> bool:
        """Return whether a version was published with this batch name."""
        return batch is not None and bool(
            self.root.last_name(f"{_MANIFESTS}/*.{_hash_batch_name(batch)}.json")
        )

    def current(self) -> Manifest:
        """Return the latest version's manifest."""
        name = self._last_manifest()
        if name is None:
            raise MissingInputError(f"Nothing has been published at {self.root.path}")
        return self._manifest(name)

    def previous(self) -> Manifest:
        """Return the previous version's manifest."""
        names = self.root.names(f"{_MANIFESTS}/*.json")
        if len(names) < 2:
            raise MissingInputError(f"There is no earlier version at {self.root.path}")
        return self._manifest(names[-2])

    def superseded(self) -> list[str]:
        """Return the paths of older versions no longer in use, for a retention job to expire."""
        active_versions = {
            _parse_version_number(folder) for folder in self.current().folders
        }
        latest_version = max(active_versions, default=0)
        return [
            self.path(folder)
            for folder in self.root.names(f"{VERSION_COLUMN}=*")
            if _parse_version_number(folder) < latest_version
            and _parse_version_number(folder) not in active_versions
        ]

    def _manifest(self, name: str) -> Manifest:
        return Manifest(**json.loads(self.root.read_text(f"{_MANIFESTS}/{name}")))

    def _last_manifest(self) -> str | None:
        return self.root.last_name(f"{_MANIFESTS}/*.json")


def _parse_version_number(folder: str) -> int:
    return int(folder.partition("/")[0].partition("=")[2])


def _hash_batch_name(batch: str | None) -> str:
    """Hash a free-text batch name so that it is safe to use in a file name."""
    return "run" if batch is None else hashlib.sha256(batch.encode()).hexdigest()[:32]
