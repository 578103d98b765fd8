"""Paged feed responses: classify bodies, cut each run at its end page, and
flatten the kept pages into records.

A feed is fetched page by page from page 1; it ends at the first reply that
is not status 200 or whose body is empty ([], {} or null). A page that is
missing, or whose body is missing, not JSON, or a non-empty object at
status 200, means the fetch cannot be trusted: the run failed.

Scale: bodies are by far the widest column, so the cut is computed on a
light projection (ids, status and body kind) and bodies are shuffled only
once, when the kept responses are joined back. Per-run results are plain
aggregates, so a run that holds a large share of all pages still splits
into partial aggregates rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.json import array_texts, field_text, json_kind, variant_kind
from tierlake.sources.workspace import shared_root

OK_STATUS = 200


def distinct_responses(pages: DataFrame) -> DataFrame:
    """One row per response_id; repeated landings of a response are copies."""
    return pages.dropDuplicates(["response_id"])


def classify_bodies(pages: DataFrame, body: str = "body") -> DataFrame:
    """Add body_kind and body_size to each response.

    body_kind is 'missing' (NULL body), 'not_json', 'null', 'array',
    'object', 'string', 'number' or 'bool'. body_size is the number of
    elements of an array or keys of an object, else NULL.
    """
    text = F.col(body)
    checked = pages.withColumn("body_kind", F.when(text.isNull(), "missing").otherwise(F.coalesce(json_kind(text), F.lit("not_json"))))
    kind, bare = F.col("body_kind"), F.trim(text)
    size = F.when(kind == "array", F.size(array_texts(text))).when(kind == "object", F.size(F.json_object_keys(text)))
    falsy_scalar = (
        ((kind == "string") & (bare == '""'))
        | ((kind == "number") & (bare.try_cast("double") == 0.0))
        | ((kind == "bool") & (bare == "false"))
    )
    return (
        checked.withColumn("body_size", size.cast("int"))
        .withColumn("falsy_scalar", F.coalesce(falsy_scalar, F.lit(False)))
    )


def _fails(status: Column, kind: Column, size: Column, falsy: Column) -> Column:
    at_ok = status.eqNullSafe(F.lit(OK_STATUS))
    return (
        kind.isin("missing", "not_json")
        | (at_ok & (kind == "object") & (size > 0))
        | (at_ok & kind.isin("string", "number", "bool") & ~falsy)
    )


def _ends(status: Column, kind: Column, size: Column, falsy: Column) -> Column:
    return (
        ~status.eqNullSafe(F.lit(OK_STATUS))
        | (kind.isin("array", "object") & (size == 0))
        | (kind == "null")
        | (kind.isin("string", "number", "bool") & falsy)
    )


def chosen_pages(classified: DataFrame) -> DataFrame:
    """Per run and page, the response of the highest attempt (then the latest
    fetch, then the greatest response_id). Light columns only."""
    pick = F.max_by(
        F.struct("response_id", "attempt", "status", "body_kind", "body_size", "falsy_scalar"),
        F.struct("attempt", "fetched_at", "response_id"),
    )
    return (
        classified.groupBy("run_id", "page")
        .agg(pick.alias("r"))
        .select("run_id", "page", "r.*")
    )


def cut_runs(chosen: DataFrame) -> DataFrame:
    """Where each run's feed ends, from its chosen pages.

    Columns: run_id, kept_pages (pages before the end page, 0 when failed),
    end_page and end_status (NULL when failed), outcome ('complete',
    'truncated' or 'failed').
    """
    s, k, n, f = F.col("status"), F.col("body_kind"), F.col("body_size"), F.col("falsy_scalar")
    marked = chosen.select(
        "run_id", "page", "status", _fails(s, k, n, f).alias("fails"), _ends(s, k, n, f).alias("ends")
    )
    stops = (
        marked.where(F.col("fails") | F.col("ends"))
        .groupBy("run_id")
        .agg(F.min_by(F.struct("page", "status", "fails"), F.col("page")).alias("stop"))
    )
    runs = chosen.select("run_id").distinct()
    before = (
        marked.join(stops, "run_id")
        .where(F.col("page") < F.col("stop.page"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("n_before"))
    )
    j = runs.join(stops, "run_id", "left").join(before, "run_id", "left")
    stop_page = F.col("stop.page")
    gapless = F.coalesce(F.col("n_before"), F.lit(0)) == stop_page - 1
    failed = stop_page.isNull() | F.col("stop.fails") | ~gapless
    outcome = (
        F.when(failed, F.lit("failed"))
        .when(F.col("stop.status").eqNullSafe(F.lit(OK_STATUS)), F.lit("complete"))
        .otherwise(F.lit("truncated"))
    )
    return j.select(
        "run_id",
        F.when(failed, F.lit(0)).otherwise(stop_page - 1).cast("int").alias("kept_pages"),
        F.when(~failed, stop_page).cast("int").alias("end_page"),
        F.when(~failed, F.col("stop.status")).cast("int").alias("end_status"),
        outcome.alias("outcome"),
    )


def kept_pages(chosen: DataFrame, cuts: DataFrame) -> DataFrame:
    """Chosen pages that lie before their run's end page, for runs that did not fail."""
    ok = cuts.where(F.col("outcome") != "failed").select("run_id", "end_page")
    return chosen.join(ok, "run_id").where(F.col("page") < F.col("end_page")).drop("end_page")


class FeedCut:
    """The bronze rule applied to landed responses, with its intermediate tables."""

    def __init__(self, pages: DataFrame):
        self.pages = pages
        # Bodies are classified where they are scanned and then dropped, so
        # only light rows reach the de-duplicating shuffle.
        light = classify_bodies(
            pages.select("response_id", "run_id", "attempt", "page", "status", "fetched_at", "body")
        ).drop("body")
        self.classified = distinct_responses(light)
        # One light row per run and page, used three times below: written
        # once to the checkpoint folder instead of re-scanning and re-parsing
        # the bodies for each use.
        shared_root(pages.sparkSession)
        self.chosen = chosen_pages(self.classified).checkpoint()
        self.runs = cut_runs(self.chosen)
        self.kept = kept_pages(self.chosen, self.runs)

    def page_counts(self) -> DataFrame:
        """Records each kept page contributed: run_id, page, record_count."""
        return self.kept.select("run_id", "page", F.col("body_size").cast("long").alias("record_count"))

    def records(self, runs: DataFrame | None = None) -> DataFrame:
        """Array elements of kept pages, in page order: run_id, page, pos,
        brewery_id and record (the element as JSON text). With `runs`, only
        the bodies of those run_ids are shuffled."""
        kept, pages = self.kept, self.pages
        if runs is not None:
            kept, pages = (df.join(runs.select("run_id"), "run_id", "left_semi") for df in (kept, pages))
        ids = kept.select("response_id", "run_id", "page")
        # De-duplicating before the join lets the partial aggregate drop
        # copies on the map side, so even a response landed a huge number of
        # times reaches the shuffle at most once per input partition.
        bodies = distinct_responses(pages.select("response_id", "body"))
        return explode_records(bodies.join(ids, "response_id"))


def explode_records(responses: DataFrame, body: str = "body") -> DataFrame:
    """One row per element of each JSON-array body: the response's other
    columns (except the body), pos, brewery_id and record.

    record keeps an object or array element as the feed wrote it (key order,
    nulls, and 0.0 as a float); scalar elements are written as JSON.
    """
    keep = [c for c in responses.columns if c != body]
    values = F.try_variant_get(F.try_parse_json(F.col(body)), "$", "array<variant>")
    elements = F.when(json_kind(body) == "array", F.arrays_zip(array_texts(body).alias("t"), values.alias("v")))
    exploded = responses.select(*keep, F.posexplode(elements).alias("pos", "e"))
    # Only the parsed value tells a string from the JSON text it may hold; a
    # body with repeated keys has none, and its records are objects.
    scalar = F.coalesce(~variant_kind(F.col("e.v")).isin("object", "array"), F.lit(False))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.when(~scalar, field_text("e.t", "id")).alias("brewery_id"),
        F.when(scalar, F.to_json("e.v")).otherwise(F.col("e.t")).alias("record"),
    )
