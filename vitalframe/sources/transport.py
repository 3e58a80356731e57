"""Transports that send requests to the live services or replay recorded responses."""

from __future__ import annotations

import http.client
import logging
import urllib.error
import urllib.parse
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions.statuses import NOT_FOUND, UNAUTHORIZED
from vitalframe.operators.merge import null_safe_key
from vitalframe.schemas import FEEDS_BY_NAME, REQUEST_KEY

log = logging.getLogger(__name__)

Request = Mapping[str, Any]
# HTTP status and body. Both are None if no response was received.
Response = tuple[int | None, str | None]


class Transport(ABC):
    def prepare(self, requests: DataFrame) -> DataFrame:
        """Add any columns ``send`` needs. Never add credentials: columns are written to disk."""
        return requests

    @abstractmethod
    def send(self, request: Request) -> Response:
        """Return the response to one request. This callable is pickled and runs on executors."""


class RecordedTransport(Transport):
    """Replays a table of recorded responses, for dry runs and offline tests.

    Returns the latest recorded response to the same request, or 404 if there is none.
    """

    def __init__(self, recording: DataFrame) -> None:
        self._recording = recording

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Join recorded responses to requests, as a recording is too large to ship to each task."""
        latest_response = F.max_by(
            F.struct("http_status", "body"), F.struct("fetched_at", "response_id")
        )
        # Lead with the hash so that sorting compares numbers instead of whole structs.
        join_key = {
            "asked_hash": F.xxhash64(*REQUEST_KEY),
            "asked": null_safe_key(*REQUEST_KEY),
        }
        responses_df = (
            self._recording.withColumns(join_key)
            .groupBy(*join_key)
            .agg(latest_response.alias("recorded"))
        )
        return (
            requests.withColumns(join_key)
            .join(responses_df, list(join_key), "left")
            .drop(*join_key)
        )

    @staticmethod
    def send(request: Request) -> Response:
        recorded = request["recorded"]
        if recorded is None:
            return NOT_FOUND, None
        return recorded["http_status"], recorded["body"]


@dataclass(frozen=True)
class HttpTransport(Transport):
    """Calls the live services. Failures are landed like any other response and are not retried.

    ``base_urls`` maps the 'tracker' and 'scale' services to their base URLs.
    ``access_token(service, user_id)`` runs on the executors, once per request, and handles token
    lookup, caching and refresh. It returns None for a revoked grant, which is landed as a 401 and
    does not block other users.
    """

    base_urls: Mapping[str, str]
    access_token: Callable[[str, str], str | None]
    timeout_seconds: float = 30.0

    def send(self, request: Request) -> Response:
        service = FEEDS_BY_NAME[request["feed"]].service
        token = self.access_token(service, request["user_id"])
        if token is None:
            return UNAUTHORIZED, None
        try:
            with self._open(self._call(request, service, token)) as response:
                return response.status, response.read().decode(
                    "utf-8", errors="replace"
                )
        except (OSError, http.client.HTTPException) as exc:
            log.warning(
                "no response for feed %s: %s", request["feed"], type(exc).__name__
            )
            return None, None

    def _call(
        self, request: Request, service: str, token: str
    ) -> urllib.request.Request:
        http_request = urllib.request.Request(
            self.base_urls[service].rstrip("/") + urllib.parse.quote(request["path"]),
            data=request["form"].encode() if request["form"] else None,
            method=request["method"],
        )
        # Use an unredirected header so that a redirect cannot leak the token to another host.
        http_request.add_unredirected_header("Authorization", f"Bearer {token}")
        return http_request

    def _open(self, http_request: urllib.request.Request):
        try:
            return urllib.request.urlopen(http_request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as error_response:
            return error_response
