"""Fetching a paged JSON feed with Spark's Python Data Source API.

A read of format `paged_json` fetches one wave of numbered pages: the pages
are split over at most `parallelism` input partitions, each fetching its
pages one after another, so no more than `parallelism` requests run at once.
Rows are (page, status, body, fetched_at); a timed-out request gives NULL
status and body, an HTTP error its status and reply text.

`fetch_feed` drives waves until a wave holds a page that ends the feed (or
fails it), landing each wave as Parquet before looking at it, so no later
action refetches anything. The landed rows carry run_id, attempt and a
response_id, ready for the bronze cut.

Transports: http(s) URLs get `per_page` and `page` query parameters; a
`file://` folder replays page files named `<page>.json`, with an optional
`<page>.status` file holding the status (200 when absent). A page with no
file replays as status 404 with a NULL body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "page int, status int, body string, fetched_at timestamp"
FORMAT = "paged_json"


def page_fetcher():
    """The function that fetches one page, built here so tasks receive it by
    value: (url, page, per_page, timeout) to (page, status, body, fetched_at)."""
    import datetime as dt
    import os
    import urllib.error
    import urllib.parse
    import urllib.request

    def fetch(url: str, page: int, per_page: int, timeout: float):
        now = dt.datetime.now(dt.timezone.utc)
        if url.startswith("file://"):
            folder = url[len("file://"):]
            body_path = os.path.join(folder, f"{page}.json")
            status_path = os.path.join(folder, f"{page}.status")
            if not os.path.exists(body_path):
                return page, 404, None, now
            with open(body_path, encoding="utf-8") as fh:
                body = fh.read()
            status = 200
            if os.path.exists(status_path):
                with open(status_path, encoding="utf-8") as fh:
                    status = int(fh.read().strip())
            return page, status, body, now
        query = urllib.parse.urlencode({"per_page": per_page, "page": page})
        sep = "&" if "?" in url else "?"
        try:
            with urllib.request.urlopen(f"{url}{sep}{query}", timeout=timeout) as resp:
                return page, resp.status, resp.read().decode("utf-8", "replace"), now
        except urllib.error.HTTPError as e:
            return page, e.code, e.read().decode("utf-8", "replace"), now
        except (urllib.error.URLError, TimeoutError, OSError):
            return page, None, None, now

    return fetch


def _source_class():
    """The DataSource class, built here so tasks receive it by value."""
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    fetch = page_fetcher()

    class PageRange(InputPartition):
        def __init__(self, pages):
            super().__init__(pages)
            self.pages = pages

    class PagedReader(DataSourceReader):
        def __init__(self, options):
            self.url = options["url"]
            self.first = int(options.get("first_page", "1"))
            self.count = int(options.get("pages", "16"))
            self.per_page = int(options.get("per_page", "50"))
            self.parallelism = max(1, int(options.get("parallelism", "4")))
            self.timeout = float(options.get("timeout", "30"))

        def partitions(self):
            pages = list(range(self.first, self.first + self.count))
            n = min(self.parallelism, len(pages)) or 1
            return [PageRange(pages[i::n]) for i in range(n)]

        def read(self, partition):
            for page in partition.pages:
                yield fetch(self.url, page, self.per_page, self.timeout)

    class PagedJsonSource(DataSource):
        @classmethod
        def name(cls):
            return FORMAT

        def schema(self):
            return SCHEMA

        def reader(self, schema):
            return PagedReader(self.options)

    return PagedJsonSource


def register(spark: SparkSession) -> None:
    """Make format 'paged_json' available on this session."""
    spark.dataSource.register(_source_class())


def read_wave(spark: SparkSession, url: str, first_page: int, pages: int, per_page: int = 50, parallelism: int = 4) -> DataFrame:
    """One wave of pages as rows of page, status, body, fetched_at."""
    return (
        spark.read.format(FORMAT)
        .option("url", url)
        .option("first_page", first_page)
        .option("pages", pages)
        .option("per_page", per_page)
        .option("parallelism", parallelism)
        .load()
    )


def fetch_feed(
    spark: SparkSession,
    url: str,
    land_path: str,
    run_id: int,
    attempt: int = 1,
    first_page: int = 1,
    per_page: int = 50,
    wave: int = 16,
    parallelism: int = 4,
) -> DataFrame:
    """Fetch waves of pages from first_page until a wave holds a terminal
    page, appending each wave to land_path; returns the landed responses.

    A page is terminal when it ends the feed (status not 200, or an empty
    body) or fails it (missing or non-JSON body, non-empty object).
    Restarting after a stop with first_page past the last landed page, as a
    new attempt, resumes the feed.
    """
    from tierlake.operators.pages import classify_bodies

    register(spark)
    page = first_page
    while True:
        rows = read_wave(spark, url, page, wave, per_page, parallelism).select(
            F.lit(run_id).cast("bigint").alias("run_id"),
            F.lit(attempt).cast("int").alias("attempt"),
            "page",
            "status",
            "body",
            "fetched_at",
        )
        rows = rows.withColumn("response_id", F.xxhash64("run_id", "attempt", "page"))
        rows.write.mode("append").parquet(land_path)
        landed = spark.read.parquet(land_path).where(
            (F.col("run_id") == run_id) & (F.col("attempt") == attempt) & F.col("page").between(page, page + wave - 1)
        )
        kinds = classify_bodies(landed)
        terminal = (
            ~F.col("status").eqNullSafe(F.lit(200))
            | F.col("body_kind").isin("missing", "not_json", "null", "string", "number", "bool")
            | (F.col("body_size") == 0)
            | (F.col("body_kind") == "object")
        )
        if not kinds.where(terminal).isEmpty():
            break
        page += wave
    return spark.read.parquet(land_path)
