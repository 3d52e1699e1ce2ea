"""The backlink index in chunks holds every link once, in rows of bounded size."""

import collections

from crawlscope.operators.links import backlink_chunks


def test_backlink_chunks(spark):
    links = [(f"p{k:04}", pos, dst) for k in range(1500) for pos, dst in enumerate(["hub", "hub", f"t{k % 300}"])]
    rows = backlink_chunks(spark.createDataFrame(links, "src string, pos int, dst string"), size=100).collect()
    found = collections.defaultdict(list)
    for r in rows:
        assert r.in_links == sorted(r.in_links) and len(r.in_links) < 170
        found[r.url] += r.in_links
    expected = collections.defaultdict(list)
    for src, _, dst in links:
        expected[dst].append(src)
    assert {u: sorted(s) for u, s in found.items()} == expected
    assert sorted(r.chunk for r in rows if r.url == "hub") == list(range(30))
    assert {r.chunk for r in rows if r.url != "hub"} == {0}
