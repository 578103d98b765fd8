"""The four basic kinds of personal data against plain Python patterns. All
numbers and addresses are made up for the tests."""

import random
import re
import time

from pyspark.sql import functions as F

from tierlake.llm import personal_data


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(match):
    return re.sub("[^0-9]", "", match)


CHECKS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m)) <= 15),
}


def _basic(text):
    return sorted(
        (m.start(), list(CHECKS).index(kind), m.end())
        for kind, (pattern, confirm) in CHECKS.items()
        for m in re.finditer(pattern, text)
        if confirm(m.group())
    )


def _texts():
    rng = random.Random(3)
    parts = [
        "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "+44 20 7946 0958", "+1",
        "ann@mail.example.org", "@x.y", "a@b", "12", "1234567", "é", "🚀", " ", "-", "  ", ".", "+", "call", "\n", "0",
    ]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([3, 30, 300]))) for _ in range(400)]
    return ["", *texts, "".join(f"é ann{i}@mail.example.org, 10.0.0.{i % 300}" for i in range(3000))]


def test_basic_kinds_match_plain_patterns(spark):
    df = spark.createDataFrame(list(enumerate(_texts())), "doc_id int, text string")
    found = personal_data.find_personal_data(df).select("doc_id", F.filter("spans", lambda s: s["rank"] < 4).alias("spans"))
    got = {r.doc_id: [(s.start, s.rank, s.end) for s in r.spans] for r in found.collect()}
    assert got == {i: _basic(t) for i, t in enumerate(_texts())}


def test_masked_text_equals_plain_replacement(spark):
    texts = _texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(df).collect()}
    for r in personal_data.mask_personal_data(df).collect():
        at, out = 0, []
        for s in spans[r.doc_id]:
            if s.start >= at:
                out += [texts[r.doc_id][at : s.start], f"<{s.kind}>"]
            at = max(at, s.end)
        assert r.text == "".join(out) + texts[r.doc_id][at:]


def test_time_grows_with_the_text(spark):
    def seconds(numbers):
        text = "".join(f"{i % 90 + 10}, 10.0.0.{i % 250}; " for i in range(numbers))
        df = spark.createDataFrame([(1, text)], "doc_id int, text string")
        start = time.perf_counter()
        assert len(personal_data.find_personal_data(df).first().spans) == numbers
        return time.perf_counter() - start

    seconds(100)
    small = seconds(5_000)
    assert seconds(50_000) < 20 * small
