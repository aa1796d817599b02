"""Commit log for a table's folder manifest, which each write replaces atomically.

Commits are numbered, and each holds the full manifest. Readers therefore need only the latest
commit and never scan obsolete folders left by earlier writes.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from cabledger.sources.folder import Folder

_COMMITS_PER_FOLDER = 1000
_MAX_ATTEMPTS = 100


@dataclass
class Commit:
    """A numbered snapshot of the table's manifest.

    `layers` maps each partition to its (version, size in bytes) pairs, oldest first.
    `loads` maps each stream that has written to the table to its latest load ID.
    """

    number: int = 0
    layers: dict[str, list[tuple[str, int]]] = field(default_factory=dict)
    loads: dict[str, str] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        """The commit's path relative to the table root."""
        return f"_commits/{self.number // _COMMITS_PER_FOLDER:07}/{self.number:010}"

    def versions(self) -> set[str]:
        """Return the version folders referenced by this commit."""
        return {version for layers in self.layers.values() for version, _ in layers}


def get_latest_commit(table: Folder) -> Commit:
    """Return the latest commit, or an empty commit if the table has never been written."""
    for group_dir in reversed(table.glob("_commits/[0-9]*")):
        if commit_dirs := table.glob(f"{group_dir}/[0-9]*"):
            return Commit(
                **json.loads(table.read_text(f"{commit_dirs[-1]}/table.json"))
            )
    return Commit()


def add_commit(table: Folder, apply_change: Callable[[Commit], None]) -> Commit:
    """Commit a change optimistically, reapplying it to the latest commit on a write conflict."""
    for _ in range(_MAX_ATTEMPTS):
        commit = get_latest_commit(table)
        draft_id = uuid.uuid4().hex
        commit.number += 1
        apply_change(commit)
        table.write_text(
            f"_commits/draft-{draft_id}/table.json", json.dumps(asdict(commit))
        )
        if table.claim(f"_commits/draft-{draft_id}", commit.folder):
            return commit
    raise OSError(f"cannot commit to {table.path} in {_MAX_ATTEMPTS} attempts")
