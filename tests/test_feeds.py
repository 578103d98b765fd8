"""Fetching sets of feeds in waves, and resuming them."""

import json
from collections import Counter, defaultdict

import pytest

from tierlake.plans import fetch_reports
from tierlake.sources import tables


def _outcome(status, body):
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return "broken"
    if status == 200 and isinstance(value, list) and value:
        return "page"
    return "end" if status != 200 or value is None or value == [] or value == {} else "broken"


def _fetched(spark, root, attempts):
    replies = defaultdict(list)
    for r in tables.load_table(spark, root, "feed_replay").collect():
        replies[r.source_id, r.page].append(r)
    out = []
    for source in {s for s, _ in replies}:
        page = 1
        for attempt in range(1, attempts + 1):
            while True:
                known = [r for r in replies.get((source, page), []) if r.attempt <= attempt]
                newest = min(known, key=lambda r: (-r.attempt, r.reply_id), default=None)
                status, body = (newest.status, newest.body) if newest else (200, "[]")
                if _outcome(status, body) != "page":
                    break
                out.append((source, page, attempt, status, body))
                page += 1
            if _outcome(status, body) == "end":
                break
        out.append((source, page, attempt, status, body))
    return Counter(out)


@pytest.mark.parametrize("folder, wave", [("sf0.01", 100), ("odd", 3)])
def test_wave_size_never_changes_the_result(spark, data_dir, folder, wave):
    root = str(data_dir / folder)
    once = fetch_reports.fetched_pages(spark, root, wave=wave)
    assert Counter(map(tuple, once.collect())) == Counter((s, p, st, b) for s, p, _, st, b in _fetched(spark, root, 1).elements())
    resumed = fetch_reports.resumed_fetches(spark, root, wave=wave)
    assert Counter(map(tuple, resumed.collect())) == _fetched(spark, root, 4)


REPLIES = "reply_id bigint, source_id bigint, page int, attempt int, status int, body string"
# Feed 1 fails on page 3 once, feed 2 on page 2 always; made up for the tests.
PREPARED = [
    (1, 1, 1, 1, 200, "[1]"), (2, 1, 2, 1, 200, "[2]"), (3, 1, 3, 1, None, None), (4, 1, 3, 2, 200, "[3]"),
    (5, 1, 4, 1, 200, "[4]"), (6, 1, 4, 2, 200, "[5]"), (7, 2, 1, 1, 200, "[6]"), (8, 2, 2, 1, 502, "<html>"),
]
