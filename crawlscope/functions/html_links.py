"""HTML link helpers: the other step Spark has no built-in for.

Two small per-row functions, each wrapped in an Arrow-batched pandas UDF:

* :func:`page_hrefs` inflates a crawl payload and lists the ``href`` of every ``a``
  element in document order (tags matched case-insensitively, entities decoded,
  comments and the text of scripts, styles and titles skipped) plus the first ``base``
  href. It needs no URL, so it runs map-side on the crawl dump before any shuffle, and the
  HTML itself never leaves the task.
* :func:`resolve_hrefs` resolves those hrefs against ``http://<host>`` (or the base
  href) by the rules of RFC 3986, section 5. Unknown schemes such as ``javascript:`` and
  malformed references resolve to ``''`` and are dropped by the caller.
"""

from __future__ import annotations

import re
import sys
import zlib
from html import unescape
from typing import Iterator, NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

from crawlscope.functions.inflate import in_slices
from crawlscope.functions.markup import MARKUP, TEXT_ELEMENTS, attributes, text_end

# Ship this module's code with the UDFs so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Schemes a link may have; any other scheme fails to resolve.
KNOWN_SCHEMES = ("http", "https", "ftp", "file", "jar", "mailto")


def anchors(html: str) -> tuple[str | None, list[str]]:
    """(first base href, hrefs of all a elements in document order).

    No markup is an error: what is neither a tag nor a comment is text, and reading goes on
    behind it. A tag that the end of the page cuts short is none.
    """
    base, hrefs, at = None, [], 0
    while found := MARKUP.search(html, at):
        at = found.end()
        name = (found[2] or "").lower()
        if found[1] or not name or not found[4]:
            continue
        if name == "a":
            if (href := attributes(found[3]).get("href")) is not None:
                hrefs.append(href)
        elif name == "base":
            base = base or attributes(found[3]).get("href") or None
        elif name in TEXT_ELEMENTS:
            at = text_end(name, html, at)
    return base, hrefs


def text_stretches(html: str) -> list[str]:
    """The text between each two tags or comments, decoded; scripts and styles have none."""
    out, at = [], 0
    while found := MARKUP.search(html, at):
        out.append(html[at : found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if name in TEXT_ELEMENTS and not found[1]:
            stop = text_end(name, html, at)
            if name not in ("script", "style"):
                out.append(html[at:stop])
            at = stop
    out.append(html[at:])
    return [unescape(text) for text in out if text and not text.isspace()]


def page_hrefs(data: bytes | None) -> dict | None:
    """Inflate one payload and list its anchors; None when the payload is corrupt."""
    if data is None or len(data) == 0:
        return None
    d = zlib.decompressobj()
    try:
        raw = d.decompress(data)
    except zlib.error:
        return None
    if not d.eof:
        return None
    base, hrefs = anchors(raw.decode("utf-8", errors="replace"))
    return {"base_href": base, "hrefs": hrefs}


class Reference(NamedTuple):
    """The five components of a URI reference; those that are absent are None."""

    scheme: str | None
    authority: str | None
    path: str
    query: str | None
    fragment: str | None

    def text(self) -> str:
        """The components put together again (RFC 3986, 5.3)."""
        return "".join(
            (
                "" if self.scheme is None else f"{self.scheme}:",
                "" if self.authority is None else f"//{self.authority}",
                self.path,
                "" if self.query is None else f"?{self.query}",
                "" if self.fragment is None else f"#{self.fragment}",
            )
        )


_COMPONENTS = re.compile(
    r"(?:([a-zA-Z][a-zA-Z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?", re.DOTALL
)
_PORT = re.compile(r"(?:.*@)?(?:\[[^\]]*\]|[^:\[]*)(?::\d*)?", re.DOTALL)
_BLANKS = "".join(map(chr, range(0x21)))


def split_reference(text: str) -> Reference:
    """Components of a reference without outer blanks and control characters."""
    scheme, *rest = _COMPONENTS.fullmatch(text.strip(_BLANKS)).groups()
    return Reference(scheme and scheme.lower(), *rest)


def _joined_path(base: Reference, path: str) -> str:
    """A relative path behind the base's last slash, without dot segments (5.2.3 and 5.2.4).

    Steps above the root stay, because crawled URLs are recorded with them.
    """
    done: list[str] = []
    segments = (base.path[: base.path.rfind("/") + 1] + path if base.path else f"/{path}").split("/")
    for segment in segments:
        if segment == ".." and len(done) > 1 and done[-1] != "..":
            done.pop()
        elif segment != ".":
            done.append(segment)
    if segments[-1] == "." or (segments[-1] == ".." and done[-1] != ".."):
        done.append("")
    return "/".join(done)


def rejection(link: Reference) -> str | None:
    """Why a reference cannot be resolved, or None if it can."""
    if link.scheme == "javascript":
        return "javascript"
    if link.scheme not in (None, *KNOWN_SCHEMES):
        return "unknown_scheme"
    if link.authority is not None and not _PORT.fullmatch(link.authority):
        return "malformed"
    return "malformed" if link.scheme == "jar" and "!/" not in link.path else None


def resolve(base: str, ref: str) -> str:
    """Absolute form of ``ref`` against ``base``; '' when it cannot be resolved."""
    start, link = split_reference(base), split_reference(ref)
    if rejection(link):
        return ""
    if link.scheme not in (None, start.scheme):
        return link.text()
    if link.authority is not None:
        return link._replace(scheme=start.scheme).text()
    if link.path.startswith("/"):
        path, query = link.path, link.query
    elif link.path:
        path, query = _joined_path(start, link.path), link.query
    elif link.query is not None:
        path, query = start.path or "/", link.query
    else:
        path, query = start.path, start.query
    return Reference(start.scheme, start.authority, path, query, link.fragment).text()


def resolve_all(host: str | None, base_href: str | None, hrefs) -> list[str]:
    """Resolve a page's hrefs against ``http://<host>`` or its base href, in order."""
    if hrefs is None:
        return []
    base = f"http://{host}"
    if base_href:
        declared = resolve(base, base_href)
        if declared:
            base = declared
    return [resolve(base, h) for h in hrefs]


PAGE_HREFS_TYPE = T.StructType(
    [
        T.StructField("base_href", T.StringType()),
        T.StructField("hrefs", T.ArrayType(T.StringType())),
    ]
)


@F.pandas_udf(PAGE_HREFS_TYPE)
def page_hrefs_udf(payload: pd.Series) -> pd.DataFrame:
    """Arrow UDF: compressed page bytes to (base_href, hrefs); both NULL when corrupt."""
    out = [page_hrefs(p) for p in payload]
    return pd.DataFrame(
        {
            "base_href": [None if o is None else o["base_href"] for o in out],
            "hrefs": [None if o is None else o["hrefs"] for o in out],
        }
    )


@F.pandas_udf(T.ArrayType(T.StringType()))
def resolve_hrefs_udf(host: pd.Series, base_href: pd.Series, hrefs: pd.Series) -> pd.Series:
    """Arrow UDF: absolute link URLs of one page, '' where a link cannot be resolved."""
    return pd.Series(
        [resolve_all(h, b, None if r is None else list(r)) for h, b, r in zip(host, base_href, hrefs)]
    )


@F.arrow_udf(T.ArrayType(T.StringType()))
def text_stretches_udf(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Arrow UDF: the stretches of text of each page; NULL for NULL."""
    return in_slices(pages, lambda page: None if page is None else text_stretches(page), pa.list_(pa.string()))


@F.pandas_udf(T.ArrayType(T.StringType()))
def rejections_udf(hrefs: pd.Series) -> pd.Series:
    """Arrow UDF: for each href of a page, why it cannot be resolved, or NULL."""
    return hrefs.map(lambda page: None if page is None else [rejection(split_reference(h)) for h in page])


# Not to be repeated or moved by the optimizer: one scan of a page costs more than any plan can save.
page_hrefs_udf = page_hrefs_udf.asNondeterministic()
