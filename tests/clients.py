"""Stand-ins for a key-value store and a message producer (made up for the
tests; no service is contacted).  What a client receives in one request
becomes a file, so that tests can read what tasks sent."""

from __future__ import annotations

import json
import os
import time
import uuid


def _keep(folder: str, what: list) -> None:
    with open(os.path.join(folder, f"{time.time_ns():020}-{uuid.uuid4().hex}.json"), "w") as f:
        json.dump(what, f)


def received(folder: str) -> list[list]:
    """All requests in the order in which they came."""
    return [json.load(open(os.path.join(folder, name))) for name in sorted(os.listdir(folder))]


class FileHash:
    """The part of a key-value client that sets fields of hashes."""

    def __init__(self, folder: str):
        self.folder, self.held = folder, []

    def pipeline(self) -> FileHash:
        return FileHash(self.folder)

    def hset(self, name: str, key: str, value: str) -> None:
        self.held.append((name, key, value))

    def execute(self) -> None:
        if self.held:
            _keep(self.folder, self.held)
        self.held = []

    def contents(self, name: str) -> dict[str, str]:
        return {key: value for request in received(self.folder) for n, key, value in request if n == name}


class FileProducer:
    def __init__(self, folder: str):
        self.folder, self.held = folder, []

    def send(self, topic: str, value: bytes, key: bytes | None = None) -> None:
        self.held.append({"topic": topic, "key": key and key.decode(), "value": value.decode()})

    def flush(self) -> None:
        if self.held:
            _keep(self.folder, self.held)
        self.held = []
