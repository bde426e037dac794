"""Fetching one provider document per location as a distributed job.

Requests are rows; ``mapInPandas`` spreads them over tasks and calls a
transport for each.  The transport is injected: an HTTP client for a provider, or
one that answers from what a request row carries.  The responses should be
written at once (see ``land_raw_json``) so that recomputing lineage never
fetches again.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame

RESPONSE_SCHEMA = "city_id bigint, status string, payload string"

#: Takes a request row, with its columns as attributes, and returns the document.
Transport = Callable[[Any], str]


class FetchError(RuntimeError):
    """A request failed, returned invalid JSON or an empty body."""


def http_transport(url: str, timeout: float = 30, headers: Mapping[str, str] | None = None,
                   open_url: Callable[..., Any] = urllib.request.urlopen) -> Transport:
    """A transport that gets each document from a provider.

    ``url`` names columns of the request in braces, such as ``https://host/forecast?id={city_id}``; their values
    are quoted.  A status of an error, or no answer within ``timeout`` seconds, fails the request."""
    def get(request: Any) -> str:
        fields = {name: urllib.parse.quote(str(value), safe="") for name, value in request._asdict().items()}
        with open_url(urllib.request.Request(url.format_map(fields), headers=dict(headers or {})), timeout=timeout) as answer:
            return answer.read().decode("utf-8")
    return get


def fetch_documents(requests: DataFrame, transport: Transport, partitions: int | None = None,
                    strict: bool = True) -> DataFrame:
    """One response row per request row, which has a ``city_id`` and whatever else
    the transport needs.

    In strict mode the first failure fails the job; otherwise failures are
    returned with status ``error`` and the error text as payload."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for request in batch.itertuples(index=False):
                city = int(request.city_id)
                try:
                    body = transport(request)
                    if not body:
                        raise FetchError(f"empty body for {city}")
                    json.loads(body)
                    out.append((city, "ok", body))
                except Exception as e:
                    if strict:
                        raise FetchError(f"fetch failed for {city}: {e}") from e
                    out.append((city, "error", str(e)))
            yield pd.DataFrame(out, columns=["city_id", "status", "payload"])

    if partitions:
        requests = requests.repartition(partitions)
    return requests.mapInPandas(run, RESPONSE_SCHEMA)
