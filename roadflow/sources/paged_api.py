"""The count API as a partitioned Python data source.

Each input partition fetches one year's pages (or one page range of a year)
serially, and partitions run in parallel on executors; ``max_parallel`` caps
how many partitions exist, and so how many fetch at once.  A page that
answers HTTP 429 is retried up to five times, waiting 1, 2, 4, 8 and 16
seconds; any other failure raises.  Rows have the landed-pages schema, so the
result feeds :func:`roadflow.sources.pages.scan_paged_json` unchanged.

The transport (how a page is fetched) and the sleep function are injectable:
pass ``transport`` as "module:attribute" naming a callable
``(page, year) -> (status, body)``, or a factory of one that takes the
``transport_arg`` option.  The default transport does an HTTP GET of
``base_url`` with ``page`` and ``year`` query parameters.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from roadflow.schemas import COUNT_PAGE_SCHEMA
from roadflow.session import ship_package

RETRY_WAITS = (1, 2, 4, 8, 16)
FORMAT_NAME = "roadflow_paged_api"


class RateLimited(Exception):
    """The API kept answering 429 after every retry."""


class HttpTransport:
    """GET ``base_url?page=N&year=Y``; returns (status, body text)."""

    def __init__(self, base_url: str, timeout: float = 60.0):
        self.base_url = base_url
        self.timeout = timeout

    def __call__(self, page: int, year: int) -> tuple[int, str]:
        url = f"{self.base_url}?{urllib.parse.urlencode({'page': page, 'year': year})}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def fetch_page(transport, page: int, year: int, sleep=time.sleep, waits=RETRY_WAITS):
    """One page, retrying only rate-limit answers with doubling waits.

    Returns the list of (status, body) answers received, the last one a 200.
    """
    answers = []
    for attempt in range(len(waits) + 1):
        status, body = transport(page, year)
        answers.append((status, body))
        if status == 200:
            return answers
        if status != 429:
            raise RuntimeError(f"page {page} of {year}: HTTP {status}")
        if attempt < len(waits):
            sleep(waits[attempt])
    raise RateLimited(f"page {page} of {year}: still rate-limited after {len(waits)} retries")


def _stop_after(body: str, page: int) -> bool:
    """Whether a run stops after this page: empty data, or the page count reached."""
    try:
        doc = json.loads(body)
    except ValueError:
        return True
    if not isinstance(doc, dict) or not doc.get("data"):
        return True
    count = doc.get("last_page") or doc.get("total_pages")
    try:
        count = int(float(str(count).strip())) if count not in (None, "") else None
    except ValueError:
        count = None
    return count is not None and count > 0 and page >= count


class _YearPartition(InputPartition):
    def __init__(self, run_id: int, year: int, first: int, last: int | None):
        super().__init__(None)
        self.run_id = run_id
        self.year = year
        self.first = first
        self.last = last


def _load(spec: str):
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.years = [int(y) for y in options["years"].split(",") if y.strip()]
        self.pages = int(options["pages"]) if options.get("pages") else None
        self.max_parallel = int(options.get("max_parallel", "4"))
        self.run_base = int(options.get("run_id", str(int(time.time()))))
        self.transport_spec = options.get("transport")
        self.transport_arg = options.get("transport_arg")
        self.base_url = options.get("base_url")
        self.sleep_spec = options.get("sleep")
        if not self.transport_spec and not self.base_url:
            raise ValueError("give base_url, or transport as module:callable")

    def partitions(self):
        parts = []
        for i, year in enumerate(self.years):
            run_id = self.run_base * 1000 + i
            if self.pages is None:
                parts.append(_YearPartition(run_id, year, 1, None))
            else:
                per = max(1, -(-self.pages * len(self.years) // self.max_parallel))
                for first in range(1, self.pages + 1, per):
                    parts.append(_YearPartition(run_id, year, first, min(self.pages, first + per - 1)))
        return parts

    def read(self, partition: _YearPartition):
        if self.transport_spec:
            transport = _load(self.transport_spec)
            if self.transport_arg is not None:
                transport = transport(self.transport_arg)
        else:
            transport = HttpTransport(self.base_url)
        sleep = _load(self.sleep_spec) if self.sleep_spec else time.sleep
        page = partition.first
        while partition.last is None or page <= partition.last:
            answers = fetch_page(transport, page, partition.year, sleep)
            for attempt, (status, body) in enumerate(answers):
                key = f"{partition.run_id}:{page}:{attempt}".encode()
                fetch_id = int.from_bytes(hashlib.blake2b(key, digest_size=7).digest(), "big")
                yield (fetch_id, partition.run_id, partition.year, page, dt.datetime.now(dt.timezone.utc), status, body)
            if partition.last is None and _stop_after(answers[-1][1], page):
                break
            page += 1


class PagedApiSource(DataSource):
    """``spark.read.format("roadflow_paged_api").option("years", "2023,2024")...``"""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> str:
        return COUNT_PAGE_SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(PagedApiSource)


def read_pages_from_api(spark, years, max_parallel: int = 4, pages: int | None = None, **options):
    """Fetched pages of the given years as a DataFrame with the landed-pages schema."""
    register(spark)
    ship_package(spark)
    reader = spark.read.format(FORMAT_NAME).option("years", ",".join(str(int(y)) for y in years))
    reader = reader.option("max_parallel", str(max_parallel))
    if pages is not None:
        reader = reader.option("pages", str(pages))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
