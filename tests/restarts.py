"""Helper for simulating a crash by modifying a streaming query's checkpoint."""

from __future__ import annotations

from pathlib import Path

from faremill.streaming.workspace import Workspace


def delete_last_commit(workspace: Workspace, query_name: str) -> None:
    """Simulate a crash between writing and committing the last batch, so a restart replays it."""
    commits_dir = Path(workspace.checkpoint(query_name), "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
