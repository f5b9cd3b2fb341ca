"""Fetching feeds: a Spark data source that downloads a list of URLs.

``spark.dataSource.register(FeedSource)`` makes ``spark.read.format("feeds")`` known, with the options
``urls`` (separated by white space), ``poll_id``, ``at_once`` (URLs for one task, 16 if not given) and
``timeout`` (seconds for one answer, 30).  It gives one row per URL, of the form in which fetches are
landed: a URL that fails has no body but the reason.
"""

from __future__ import annotations

import datetime as dt
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


def http_get(url: str, timeout: float) -> str:
    with urllib.request.urlopen(url, timeout=timeout) as response:
        return response.read().decode(response.headers.get_content_charset() or "utf-8", errors="replace")


@dataclass
class UrlGroup(InputPartition):
    urls: list[str]


class FeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str], get):
        self.urls, self.poll_id = options["urls"].split(), int(options["poll_id"])
        self.at_once, self.timeout, self.get = int(options.get("at_once", 16)), float(options.get("timeout", 30)), get

    def partitions(self) -> list[UrlGroup]:
        groups = -(-len(self.urls) // self.at_once)
        return [UrlGroup(self.urls[k::groups]) for k in range(groups)] or [UrlGroup([])]

    def read(self, group: UrlGroup) -> Iterator[tuple]:
        for url in group.urls:
            at, body, error = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0), None, None
            try:
                body = self.get(url, self.timeout)
            except Exception as problem:  # whatever goes wrong with one feed is that feed's result
                error = f"{type(problem).__name__}: {problem}"
            yield self.poll_id, url, at, body, error


class FeedSource(DataSource):
    #: How a URL becomes a text; a subclass can read from elsewhere.
    get = staticmethod(http_get)

    @classmethod
    def name(cls) -> str:
        return "feeds"

    def schema(self) -> str:
        return "poll_id long, source_url string, fetched_at timestamp_ntz, body string, error string"

    def reader(self, schema) -> FeedReader:
        return FeedReader(self.options, self.get)
