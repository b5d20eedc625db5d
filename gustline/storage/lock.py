"""Table write lock that allows only one writer at a time to commit files."""

import random
import time
import uuid
from typing import Self

from gustline.storage.files import FileSystem

# A writer is presumed dead after LEASE_SECONDS without a renewal. Clock skew between writers must be within half that.
LEASE_SECONDS = 60
WAIT_SECONDS = 55


class ConcurrentWriteError(RuntimeError):
    """Raised on a write conflict. The other writer's data is intact, and the failed write can be retried."""


class WriteLock:
    """Lease-based lock. A writer creates a lease in `folder` and holds the lock if no other lease is active."""

    def __init__(self, fs: FileSystem, folder: str):
        self._files, self._folder = fs, folder

    def __enter__(self) -> Self:
        deadline = time.monotonic() + WAIT_SECONDS
        while True:
            self._claim()
            lease_ages = (
                time.time() - float(name.partition("-")[0])
                for name in self._files.names(self._folder, "*")
            )
            if sum(age < LEASE_SECONDS for age in lease_ages) == 1:
                return self
            self._files.remove(self._own)
            if time.monotonic() > deadline:
                raise ConcurrentWriteError(f"another writer holds {self._folder}")
            time.sleep(random.uniform(0.02, 0.3))

    def __exit__(self, *_) -> None:
        self._files.remove(self._own)

    def renew(self) -> None:
        """Renew the lease; call between steps. Raises if it has expired, since another writer may hold the lock."""
        lease_age = time.time() - self._since
        previous_lease = self._own
        if lease_age > LEASE_SECONDS:
            raise TimeoutError(
                f"the lock {self._folder} ran out; check the table for writes made meanwhile"
            )
        if lease_age > LEASE_SECONDS / 10:
            self._claim()
            self._files.remove(previous_lease)

    def _claim(self) -> None:
        self._since = time.time()
        self._own = f"{self._folder}/{self._since:.3f}-{uuid.uuid4().hex}"
        self._files.make_folder(self._own)
