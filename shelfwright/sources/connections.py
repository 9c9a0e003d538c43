"""HTTP connections that reach only public addresses, and stay open from one request to the next."""

import contextlib
import http.client
import ipaddress
import socket
import urllib.request
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

_CONNECTION_TYPES = {
    "http": http.client.HTTPConnection,
    "https": http.client.HTTPSConnection,
}

_Origin = tuple[str, str, int]


def resolve_public_addresses(host: str) -> list[str]:
    """A host's addresses. There are none if it is unknown or any is private: a feed must not reach into our network."""
    try:
        addresses = [
            found[4][0]
            for found in socket.getaddrinfo(host, None, type=socket.SOCK_STREAM)
        ]
    except (OSError, UnicodeError):
        return []
    return (
        addresses
        if all(ipaddress.ip_address(address).is_global for address in addresses)
        else []
    )


def connect_publicly(host: str, port: int, timeout: float) -> socket.socket:
    """Connect to one of the very addresses that were checked, since a second lookup might give a private one."""
    addresses = resolve_public_addresses(host)
    for address in addresses:
        with contextlib.suppress(OSError):
            connected = socket.create_connection(
                (address, port), timeout / len(addresses)
            )
            connected.settimeout(timeout)
            return connected
    raise ConnectionError(f"{host} has no public address that answers")


class ConnectionPool:
    """Sends GET requests for any number of threads, and keeps the ``max_idle`` latest connections for reuse."""

    def __init__(
        self,
        max_idle: int = 64,
        connect: Callable[[str, int, float], socket.socket] = connect_publicly,
    ) -> None:
        self._max_idle = max_idle
        self._connect = connect
        # A connection belongs to the thread that pops it. That is atomic, and a lock could not be sent to tasks.
        self._idle: dict[http.client.HTTPConnection, _Origin] = {}

    @contextlib.contextmanager
    def __call__(self, url: str, timeout: float) -> Iterator[http.client.HTTPResponse]:
        """The response to one request, whatever its status. A proxy that the environment names is respected."""
        parts = urlsplit(url)
        if (
            parts.scheme in urllib.request.getproxies()
            and not urllib.request.proxy_bypass(parts.hostname)
        ):
            with _get_via_proxy(url, timeout) as response:
                yield response
            return
        origin = (
            parts.scheme,
            parts.hostname,
            parts.port or _CONNECTION_TYPES[parts.scheme].default_port,
        )
        target = (parts.path or "/") + (parts.query and f"?{parts.query}")
        connection = self._take(origin)
        with contextlib.ExitStack() as cleanup:
            cleanup.callback(connection.close)
            with _get_with_retry(connection, target, timeout) as response:
                yield response
                is_drained = response.isclosed() or response.length == 0
            if is_drained and not response.will_close:
                cleanup.pop_all()
                self._keep(connection, origin)

    def _take(self, origin: _Origin) -> http.client.HTTPConnection:
        for connection, its_origin in self._idle.copy().items():
            if its_origin == origin and self._idle.pop(connection, None):
                return connection
        scheme, host, port = origin
        connection = _CONNECTION_TYPES[scheme](host, port)
        connect = self._connect
        connection._create_connection = lambda _address, timeout, _source: connect(
            host, port, timeout
        )
        return connection

    def _keep(self, connection: http.client.HTTPConnection, origin: _Origin) -> None:
        self._idle[connection] = origin
        for surplus in list(reversed(self._idle.copy()))[self._max_idle :]:
            if self._idle.pop(surplus, None):
                surplus.close()


def _get_with_retry(
    connection: http.client.HTTPConnection, target: str, timeout: float
) -> http.client.HTTPResponse:
    """Send a request. If the host has hung up on an idle connection, send it again on a new one."""
    connection.timeout = timeout
    if connection.sock:
        try:
            connection.sock.settimeout(timeout)
            return _send_request(connection, target)
        except TimeoutError:
            raise
        except OSError:
            connection.close()
    return _send_request(connection, target)


def _send_request(
    connection: http.client.HTTPConnection, target: str
) -> http.client.HTTPResponse:
    connection.request("GET", target, headers={"User-Agent": "shelfwright"})
    return connection.getresponse()


def _get_via_proxy(url: str, timeout: float) -> http.client.HTTPResponse:
    opener = urllib.request.OpenerDirector()
    for handler in (
        urllib.request.ProxyHandler,
        urllib.request.HTTPHandler,
        urllib.request.HTTPSHandler,
    ):
        opener.add_handler(handler())
    return opener.open(url, timeout=timeout)
