"""A Spark data source that pages through the payments JSON API in parallel.

``spark.read.format("paged_payments_api")`` with options ``url``, ``state``
and optionally ``page_size`` (default 500), ``pages_per_partition`` (default
20) and ``fetcher`` (``module:function`` taking ``(url, params, timeout)`` and
returning the decoded JSON page).  The driver fetches the first page to learn
the total; each input partition then fetches its own range of offsets on an
executor, advancing by the rows received until its range is filled, the
total is reached or a page comes back empty.
"""

from __future__ import annotations

import importlib
import json
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from paylens.schema import CMS
from paylens.session import ship_package

COLUMNS = [*CMS.raw_columns(), "record_id", "recipient_city"]


def http_fetch(url: str, params: dict, timeout: float = 120.0) -> dict:
    """GET one page and decode its JSON body (no retry)."""
    query = urllib.parse.urlencode(params)
    with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
        return json.loads(resp.read().decode("utf-8"))


def _resolve(spec: str | None):
    if not spec:
        return http_fetch
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def page_params(state: str, offset: int, limit: int) -> dict:
    """Query parameters of one page: limit, offset and one equality condition on the state."""
    return {"limit": limit, "offset": offset, "conditions[0][property]": "recipient_state",
            "conditions[0][value]": state, "conditions[0][operator]": "="}


class OffsetRange(InputPartition):
    def __init__(self, start: int, stop: int):
        self.start, self.stop = start, stop


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.state = options["state"]
        self.limit = int(options.get("page_size", 500))
        self.per_part = int(options.get("pages_per_partition", 20))
        self.fetcher_spec = options.get("fetcher")
        self.timeout = float(options.get("timeout", 120))

    def partitions(self):
        fetch = _resolve(self.fetcher_spec)
        total = int(fetch(self.url, page_params(self.state, 0, self.limit), self.timeout).get("count", 0))
        span = self.limit * self.per_part
        return [OffsetRange(s, min(s + span, total)) for s in range(0, total, span)] or [OffsetRange(0, 0)]

    def read(self, partition: OffsetRange) -> Iterator[tuple]:
        fetch = _resolve(self.fetcher_spec)
        offset = partition.start
        while offset < partition.stop:
            limit = min(self.limit, partition.stop - offset)
            batch = fetch(self.url, page_params(self.state, offset, limit), self.timeout).get("results", [])
            if not batch:
                break
            for rec in batch:
                yield tuple(None if rec.get(c) is None else str(rec.get(c)) for c in COLUMNS)
            offset += len(batch)


class PagedApiDataSource(DataSource):
    """Parallel reader of the paged payments API (see the module docstring)."""

    @classmethod
    def name(cls) -> str:
        return "paged_payments_api"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in COLUMNS)

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options)


def register(spark) -> None:
    """Register the data source (and ship this package to Python workers)."""
    ship_package(spark)
    spark.dataSource.register(PagedApiDataSource)
