"""A small JSON state document, updated atomically so that an interrupted job leaves the previous version intact."""

import json
from bisect import bisect_left

from firstbell.files import HadoopPath


class Bookmark:
    """Versioned state stored as numbered files in one directory. The highest version is current. Assumes a single writer."""

    def __init__(self, folder: HadoopPath):
        self.folder = folder

    def number(self) -> int:
        """Return the latest version number, or 0 if none. Uses binary search, as listing slows down with many versions."""
        high = 1
        while self._file(high).exists():
            high *= 2
        return (
            bisect_left(
                range(high),
                True,
                high // 2 + 1,
                key=lambda version: not self._file(version).exists(),
            )
            - 1
        )

    def read(self) -> dict:
        """Return the latest state, or an empty dict if none has been written."""
        version = self.number()
        return json.loads(self._file(version).read_text()) if version else {}

    def write(self, state: dict) -> None:
        temp_file = self.folder.unused_child("draft")
        temp_file.write_text(json.dumps(state))
        temp_file.publish_as(self._file(self.number() + 1))

    def _file(self, version: int) -> HadoopPath:
        return self.folder / f"{version:012d}.json"
