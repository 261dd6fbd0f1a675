"""File-based locking that prevents concurrent runs on the same warehouse."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from lawledger.sources.files import StorageFolder

LOCKS_DIR = "_locks"
HEARTBEAT_SECONDS = 30
ABANDONED_AFTER_SECONDS = 300


class AlreadyRunningError(RuntimeError):
    """Raised when another run holds the warehouse lock."""


@contextmanager
def exclusive_run(root: StorageFolder) -> Iterator[None]:
    """Hold the warehouse lock for the duration of the block, failing fast if another run holds it.

    Each run writes its lock file before checking for others, so at least one of two concurrent runs detects the
    conflict. A heartbeat thread refreshes the file; a killed run's lock expires after `ABANDONED_AFTER_SECONDS`.
    """
    with root.temporary(f"{LOCKS_DIR}/run-") as lock_file:
        root.write_text(lock_file.name, "")
        lock_mtimes = root.modified(LOCKS_DIR)
        now = lock_mtimes.pop(lock_file.name.removeprefix(f"{LOCKS_DIR}/"))
        if any(now - mtime < ABANDONED_AFTER_SECONDS for mtime in lock_mtimes.values()):
            raise AlreadyRunningError(f"Another run is working on {root.uri}")

        stop_event = threading.Event()

        def renew_lock() -> None:
            while not stop_event.wait(HEARTBEAT_SECONDS):
                root.write_text(lock_file.name, "")

        heartbeat = threading.Thread(target=renew_lock, daemon=True)
        heartbeat.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat.join()
