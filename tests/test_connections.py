"""Tests for HTTP connection pooling, using fake hosts and in-memory sockets."""

import io
import socket

import pytest
from pyspark import cloudpickle

from shelfwright.sources.connections import ConnectionPool
from shelfwright.sources.image_web import NO_RESPONSE, WebSource

HTTP_RESPONSES = {
    b"/ok?size=2": b"200 OK\r\nContent-Length: 7\r\n\r\npicture",
    b"/chunked": b"200 OK\r\nTransfer-Encoding: chunked\r\n\r\n7\r\npicture\r\n0\r\n\r\n",
    b"/last": b"200 OK\r\nConnection: close\r\nContent-Length: 7\r\n\r\npicture",
    b"/gone": b"404 Not Found\r\nContent-Length: 5\r\n\r\nsorry",
    b"/cut": b"200 OK\r\nContent-Length: 50\r\n\r\nhalf",
}
IMAGE_RESPONSE = (200, None, b"picture")


class MemorySocket:
    def __init__(self) -> None:
        self.is_open = True
        self.has_hung_up = False
        self.reply = b""

    def sendall(self, request: bytes) -> None:
        self.reply = (
            b""
            if self.has_hung_up
            else b"HTTP/1.1 " + HTTP_RESPONSES[request.split()[1]]
        )

    def makefile(self, mode: str) -> io.BytesIO:
        return io.BytesIO(self.reply)

    def close(self) -> None:
        self.is_open = False

    def settimeout(self, *args) -> None:
        pass

    setsockopt = settimeout


@pytest.fixture
def sockets(monkeypatch) -> list[MemorySocket]:
    monkeypatch.setenv("no_proxy", "*")
    return []


@pytest.fixture
def download(sockets):
    def connect(host, port, timeout):
        sockets.append(MemorySocket())
        return sockets[-1]

    source = WebSource(
        allows_host=bool, open_url=ConnectionPool(max_idle=2, connect=connect)
    )
    return lambda path, host="a": source.download(f"http://{host}.example/{path}", {})


def test_requests_to_same_host_reuse_connection(download, sockets):
    assert [download(path) for path in ("ok?size=2", "chunked", "ok?size=2#top")] == [
        IMAGE_RESPONSE
    ] * 3
    assert len(sockets) == 1


@pytest.mark.parametrize(
    ("path", "answer"),
    [("last", IMAGE_RESPONSE), ("gone", (404, None, None)), ("cut", NO_RESPONSE)],
)
def test_connection_is_closed_after_close_header_or_incomplete_read(
    download, sockets, path, answer
):
    assert [download(path), download("chunked")] == [answer, IMAGE_RESPONSE]
    assert [sock.is_open for sock in sockets] == [False, True]


def test_reconnects_when_host_closes_idle_connection(download, sockets):
    download("chunked")
    sockets[0].has_hung_up = True
    assert download("chunked") == IMAGE_RESPONSE
    assert [sock.is_open for sock in sockets] == [False, True]


def test_pool_evicts_least_recently_used_connection(download, sockets):
    assert [download("chunked", host) for host in "abac"] == [IMAGE_RESPONSE] * 4
    assert [sock.is_open for sock in sockets] == [True, False, True]


@pytest.mark.parametrize(
    ("second", "reached"), [("1.1.1.1", [("1.1.1.1", 80)]), ("10.0.0.1", [])]
)
def test_dns_rebinding_to_private_address_is_blocked(
    monkeypatch, sockets, second, reached
):
    resolved_ips = iter(["1.1.1.1", second])
    connected_addresses = []

    def create_connection(address, timeout):
        connected_addresses.append(address)
        return MemorySocket()

    monkeypatch.setattr(
        socket, "getaddrinfo", lambda *_, **__: [(0, 0, 0, "", (next(resolved_ips), 0))]
    )
    monkeypatch.setattr(socket, "create_connection", create_connection)
    source = cloudpickle.loads(cloudpickle.dumps(WebSource()))
    assert source.download("http://a.example/chunked", {}) == (
        IMAGE_RESPONSE if reached else NO_RESPONSE
    )
    assert connected_addresses == reached
