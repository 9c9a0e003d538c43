"""Image source that downloads from the vendors' web hosts."""

import http.client
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from urllib.parse import quote, urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwright.sources.connections import ConnectionPool, resolve_public_addresses

_REDIRECT_STATUSES = (301, 302, 303, 307, 308)
_URL_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"
_READ_BYTES = 64 << 10
_RESPONSE_SCHEMA = "url string, http_status int, content_type string, content binary"
_ARROW_RESPONSE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "http_status": pa.int32(),
        "content_type": pa.string(),
        "content": pa.binary(),
    }
)

ImageResponse = tuple[int | None, str | None, bytes | None]
NO_RESPONSE: ImageResponse = (None, None, None)


def is_public_host(host: str) -> bool:
    """Return False if the host cannot be resolved or has a private address."""
    return bool(resolve_public_addresses(host))


@dataclass(frozen=True)
class WebSource:
    """Image downloader with a timeout, a size limit and a per-host concurrency limit.

    A host's URLs are hashed into ``connections_per_host`` queues (lanes). Each queue belongs to one task and
    sends one request at a time, so the limit holds cluster-wide. A task processes ``lanes_per_task`` queues
    concurrently, so a slow host does not block the others. An image above ``max_bytes`` fails as 'too_large'.
    """

    connections_per_host: int = 4
    lanes_per_task: int = 16
    timeout_seconds: float = 10.0
    max_bytes: int = 10 << 20
    max_redirects: int = 5
    allows_host: Callable[[str], bool] = is_public_host
    open_url: Callable[[str, float], AbstractContextManager] = field(
        default_factory=ConnectionPool
    )

    def __call__(self, urls: DataFrame) -> DataFrame:
        responses = self.in_lanes(urls).mapInArrow(self._answer_all, _RESPONSE_SCHEMA)
        responses = responses.selectExpr(
            "*",
            "if(http_status = 200 AND content IS NULL, 'too_large', NULL) AS refusal",
        )
        return responses if urls.columns == ["url"] else urls.join(responses, "url")

    def in_lanes(self, urls: DataFrame) -> DataFrame:
        """Repartition by host and lane. The partition count is explicit, as downloads are slow even for small inputs."""
        host = r"lower(regexp_extract(url, r'//(?:[^/?#]*@)?([^/?#:]*)'))"
        bucketed = urls.selectExpr(
            "url",
            f"{host} AS host",
            f"pmod(xxhash64(url), {self.connections_per_host}) AS lane",
        )
        return bucketed.repartition(
            urls.sparkSession.sparkContext.defaultParallelism, "host", "lane"
        )

    def download(self, url: str, allowed_hosts: dict[str, bool]) -> ImageResponse:
        """Fetch a URL, following redirects. ``allowed_hosts`` caches the result of each host check."""
        deadline = time.monotonic() + self.timeout_seconds
        try:
            for _ in range(self.max_redirects + 1):
                if not self._is_allowed(url, allowed_hosts):
                    break
                with self.open_url(
                    quote(url, _URL_SAFE_CHARS), _seconds_until(deadline)
                ) as response:
                    if response.status not in _REDIRECT_STATUSES:
                        content = (
                            self._read(response, deadline)
                            if response.status == 200
                            else None
                        )
                        return (
                            response.status,
                            response.headers.get("Content-Type"),
                            content,
                        )
                    url = urljoin(url, response.headers.get("Location", ""))
        except (OSError, ValueError, http.client.HTTPException):
            return NO_RESPONSE
        return NO_RESPONSE

    def download_lanes(
        self, url_queues: Iterable[list[str]]
    ) -> Iterator[tuple[str, ImageResponse]]:
        """Download URL queues concurrently, one request per queue at a time, and yield responses as they complete."""
        pending = deque(url_queues)
        in_flight = {}
        allowed_hosts = {}
        with ThreadPoolExecutor(self.lanes_per_task) as pool:
            while pending or in_flight:
                while pending and len(in_flight) < self.lanes_per_task:
                    queue = pending.popleft()
                    in_flight[pool.submit(self.download, queue[-1], allowed_hosts)] = (
                        queue
                    )
                for future in wait(in_flight, return_when=FIRST_COMPLETED).done:
                    queue = in_flight.pop(future)
                    yield queue.pop(), future.result()
                    if queue:
                        pending.append(queue)

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            url_queues = defaultdict(list)
            for url, host, lane in zip(*batch.to_pydict().values()):
                url_queues[host, lane].append(url)
            for url, response in self.download_lanes(url_queues.values()):
                yield pa.record_batch(
                    [[value] for value in (url, *response)],
                    schema=_ARROW_RESPONSE_SCHEMA,
                )

    def _is_allowed(self, url: str, allowed_hosts: dict[str, bool]) -> bool:
        host = (
            urlsplit(url).hostname if url.startswith(("http://", "https://")) else None
        )
        if host and host not in allowed_hosts:
            allowed_hosts[host] = self.allows_host(host)
        return allowed_hosts.get(host, False)

    def _read(
        self, response: http.client.HTTPResponse, deadline: float
    ) -> bytes | None:
        """Return the response body, or None if it exceeds ``max_bytes``."""
        content = bytearray()
        while chunk := response.read1(_READ_BYTES):
            _seconds_until(deadline)
            content += chunk
            if len(content) > self.max_bytes:
                return None
        if len(content) < int(response.headers.get("Content-Length", 0)):
            raise http.client.IncompleteRead(bytes(content))
        return bytes(content)


def _seconds_until(deadline: float) -> float:
    remaining = deadline - time.monotonic()
    if remaining <= 0:
        raise TimeoutError
    return remaining
