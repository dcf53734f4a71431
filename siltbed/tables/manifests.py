"""Versioned manifest files that list a table's data folders."""

from __future__ import annotations

from dataclasses import replace

from siltbed.errors import ConcurrentWriteError
from siltbed.storage import Folder
from siltbed.tables.snapshot import Snapshot

VERSIONS_DIR = "_versions"


class Manifests:
    """Stores each `Snapshot` in a new numbered file, since not every file system can replace a file atomically.

    Only the latest version is valid. Earlier versions are never queried, as their folders may have been deleted.
    """

    def __init__(self, table_folder: Folder, data_folder: Folder):
        self._folder = table_folder / VERSIONS_DIR
        self._data = data_folder
        self._last_seen: Snapshot | None = None

    def latest(self) -> Snapshot:
        snapshot = self._last_seen
        if snapshot is None:
            manifest_files = self._folder.glob("*.json")
            snapshot = self._read(
                int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
            )
        while self._folder.exists(_file_name(snapshot.version + 1)):
            snapshot = self._read(snapshot.version + 1)
        self._last_seen = snapshot
        return snapshot

    def add(self, snapshot: Snapshot) -> Snapshot:
        """Commit `snapshot` as the next version after the one it was derived from."""
        next_snapshot = replace(snapshot, version=snapshot.version + 1)
        if not self._folder.create_text(
            _file_name(next_snapshot.version), next_snapshot.to_json()
        ):
            raise ConcurrentWriteError(
                f"another writer has published version {next_snapshot.version} in {self._folder.path}"
            )
        self._last_seen = next_snapshot
        return next_snapshot

    def _read(self, version: int) -> Snapshot:
        """Load the snapshot for `version`. Version 0 represents a table that has not been created yet."""
        if version == 0:
            return Snapshot(self._data)
        return Snapshot.from_json(
            self._data, version, self._folder.read_text(_file_name(version))
        )


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
