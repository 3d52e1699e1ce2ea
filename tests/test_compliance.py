"""Fetches against the robots texts of their time, compared with a lookup fetch by fetch."""

import random
from datetime import datetime, timedelta, timezone

from crawlscope.operators.compliance import fetch_compliance

START = datetime(2026, 5, 1, tzinfo=timezone.utc)
RULES = ["/a", "*b", ".pdf$", "# made-up comment", ""]


def cell(row, qualifier, ts, value):
    return row, "info", qualifier, ts, value.encode()


def test_equals_a_lookup_per_fetch(spark):
    rng = random.Random(4)
    hosts = {f"h{k}.example": [f"k{k}"] for k in range(5)} | {"hot.example": ["x1", "x2"], "bare.example": []}
    millis = int(START.timestamp() * 1000)
    cells, texts = [], {}
    for host, rows in hosts.items():
        for n, row in enumerate(rows):
            cells.append(cell(row, "site", millis, f"http://{'www.' if n else ''}{host}/"))
            for _ in range(rng.randint(0, 6)):
                ts = millis + rng.randint(0, 40)
                texts.setdefault((host, row), {})[ts] = "\n".join(rng.sample(RULES, 2))
            cells += [cell(row, "robots", ts, text) for ts, text in texts.get((host, row), {}).items()]
    urls = [(d, f"http://{rng.choice([*hosts, 'hot.example'])}/{rng.choice(['a', 'ab', 'c', 'c.pdf'])}?d={d}") for d in range(200)]
    fetches = [(d, START + timedelta(microseconds=rng.randint(-2000, 42_000))) for d, _ in urls for _ in range(2)]

    expected = []
    for doc, at in set(fetches):
        url = dict(urls)[doc]
        host, path = url[7:].split("/")[0], "/" + url[7:].split("/")[1].split("?")[0]
        now = (at - START) // timedelta(microseconds=1)
        force = []
        for row in hosts[host]:
            known = [ts for ts in texts.get((host, row), {}) if (ts - millis) * 1000 <= now]
            if known:
                force.append((max(known), texts[host, row][max(known)]))
        lines = {line for _, text in force for line in text.split("\n")}
        blocked = ("/a" in lines and path.startswith("/a")) or ("*b" in lines and "b" in path) or (".pdf$" in lines and path.endswith(".pdf"))
        expected.append((doc, now, url, max((ts for ts, _ in force), default=None), blocked))

    crawl = spark.createDataFrame(fetches + fetches[:9] + [(999, START)], "doc_id long, fetched_at timestamp")
    dictionary = spark.createDataFrame(urls + [(998, "mailto:a@b.example")], "doc_id long, url string")
    table = spark.createDataFrame(cells, "row_key string, family string, qualifier string, ts long, value binary")
    found = fetch_compliance(crawl, dictionary, table).selectExpr(
        "doc_id", f"unix_micros(fetched_at) - {millis * 1000}L", "url", "robots_ts", "disallowed"
    )
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert len({r[4] for r in expected}) == 2 and None in {r[3] for r in expected}
