"""Canned HTTP responses served through Python's real HTTP client. No sockets are opened, and all sites are fake."""

from __future__ import annotations

import http.client
import io
import sys
import time
import urllib.request
from pathlib import Path

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_response(status: int, body: bytes = b"", **headers) -> bytes:
    fields = {"Content_Length": len(body), **headers}
    lines = [
        f"HTTP/1.1 {status} Canned",
        *(f"{name.replace('_', '-')}: {value}" for name, value in fields.items()),
    ]
    return "\r\n".join([*lines, "", ""]).encode() + body


class FakeSite(urllib.request.HTTPHandler):
    """Serves each path's responses in order, repeating the last. Unknown paths raise `ConnectionRefusedError`.

    Request counts are stored in the `visits` directory. Without one, the first response is always returned.
    """

    def __init__(
        self,
        pages: dict[str, list[bytes]],
        seconds_per_read: float = 0,
        visits: Path | None = None,
    ):
        super().__init__()
        self.pages = pages
        self.seconds_per_read = seconds_per_read
        self.visits = visits

    def http_open(self, request):
        def connect(host, **options):
            connection = http.client.HTTPConnection(host, **options)
            connection.sock = FakeSocket(
                self._response_to(request), self.seconds_per_read
            )
            return connection

        return self.do_open(connect, request)

    def _response_to(self, request) -> bytes:
        page = request.full_url.rpartition("/")[2]
        responses = self.pages.get(page)
        if responses is None:
            raise ConnectionRefusedError("nobody is listening")
        if self.visits is None:
            return responses[0]
        with (self.visits / f"_visits-{page}").open("ab") as counter_file:
            counter_file.write(b".")
            return responses[min(counter_file.tell(), len(responses)) - 1]


class FakeSocket:
    def __init__(self, data: bytes, seconds_per_read: float):
        self.stream = SlowStream(data)
        self.stream.pause = seconds_per_read

    def makefile(self, mode):
        return self.stream

    def sendall(self, data):
        pass

    def close(self):
        pass


class SlowStream(io.BytesIO):
    pause = 0.0

    def read1(self, size=-1):
        time.sleep(self.pause)
        return super().read1(min(size, 4096))
