"""URL column expressions, all native Spark SQL (no Python per row).

Spark's ``try_parse_url`` follows RFC 2396 URI parsing: a host is only reported for a
server-based authority, so ``a.com/x`` (no scheme), ``http://a_b.com`` and hosts with
non-ASCII letters have none, and a string that does not parse (a space, a ``|``) gives
NULL for every part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of a URI reference before its path: optional scheme and optional authority.
_BEFORE_PATH = r"^(?:[^:/?#]+:)?(?://[^/?#]*)?"
# A path that RFC 2396 normalization would change: a "." or ".." segment or a "//".
_NEEDS_NORMALIZING = r"(^|/)\.\.?(/|$)|//"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uri_part(c: Column | str, part: str) -> Column:
    """One part of a URI (HOST, PATH, PROTOCOL, QUERY, REF, AUTHORITY); NULL when absent or unparsable."""
    return F.try_parse_url(_col(c), F.lit(part))


def uri_parses(c: Column | str) -> Column:
    """True when the string parses as an RFC 2396 URI reference."""
    c = _col(c)
    return uri_part(c, "PATH").isNotNull() | uri_part(c, "PROTOCOL").isNotNull()


def uri_host(c: Column | str) -> Column:
    """Server host of a URI: case kept, port dropped, NULL when there is none."""
    return uri_part(c, "HOST")


def decoded_path(c: Column | str) -> Column:
    """Raw URI path percent-decoded as UTF-8; '+' stays a plus sign; '' when the path is empty."""
    raw = uri_part(c, "PATH")
    return F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def authority_host(c: Column | str) -> Column:
    """Authority of a ``scheme://authority`` URL without its port; NULL when there is none.

    Unlike :func:`uri_host` this keeps registry-style authorities (underscores,
    non-ASCII letters), which is what site-level link statistics group by.
    """
    auth = F.regexp_extract(_col(c), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    auth = F.regexp_replace(auth, r"^[^@]*@", "")
    auth = F.regexp_replace(auth, r":[0-9]*$", "")
    return F.when(auth != "", auth)


def normalize_path(path: Column) -> Column:
    """RFC 2396 path normalization as ``java.net.URI.normalize`` does it.

    Drops ``.`` segments, removes a segment followed by ``..`` (a leading ``..`` stays),
    collapses repeated slashes, keeps the slash after every surviving segment that had
    one, and prefixes ``./`` when a relative result would start with a segment that
    looks like a scheme.
    """
    parts = F.split(path, "/")
    indexed = F.filter(
        F.transform(parts, lambda x, i: F.struct(x.alias("s"), i.alias("i"))),
        lambda e: e["s"] != "",
    )
    empty = F.array().cast("array<struct<s:string,i:int>>")

    def step(acc: Column, e: Column) -> Column:
        last = F.element_at(acc, -1)
        pop = (e["s"] == "..") & (F.size(acc) > 0) & (last["s"] != "..")
        return (
            F.when(e["s"] == ".", acc)
            .when(pop, F.slice(acc, F.lit(1), F.size(acc) - 1))
            .otherwise(F.concat(acc, F.array(e)))
        )

    kept = F.aggregate(indexed, empty, step)
    n_kept = F.size(kept)
    absolute = path.startswith("/")
    body = F.array_join(F.transform(kept, lambda e: e["s"]), "/")
    trailing = F.when((n_kept > 0) & (F.element_at(kept, -1)["i"] < F.size(parts) - 1), "/").otherwise("")
    first = F.element_at(kept, 1)
    dot = F.when(
        ~absolute & (n_kept > 0) & (first["i"] != 0) & first["s"].contains(":"), "./"
    ).otherwise("")
    return F.concat(F.when(absolute, "/").otherwise(""), dot, body, trailing)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    A column that stands in several places of an expression is otherwise repeated there,
    and a chain of such steps grows exponentially.
    """
    return F.transform(F.array(value), lambda x: use(x))[0]


def normalize_uri(c: Column | str) -> Column:
    """``URI.normalize()`` on a string; a string that does not parse is returned as is."""
    s = _col(c)
    return bound(uri_part(s, "PATH"), lambda path: _with_normal_path(s, path))


def _with_normal_path(s: Column, path: Column) -> Column:
    prefix = F.regexp_extract(s, _BEFORE_PATH, 0)
    rest = F.substring(s, F.length(prefix) + F.length(path) + 1, 1 << 30)
    touched = path.isNotNull() & (path != "") & path.rlike(_NEEDS_NORMALIZING)
    return F.when(touched, F.concat(prefix, normalize_path(path), rest)).otherwise(s)


def canonical_url(c: Column | str) -> Column:
    """The canonical join key of a URL.

    In order: every ``https:`` becomes ``http:``; every ``www.``, space, ``<br/>``,
    ``<br>`` and double quote is deleted; ``http:`` is prefixed to a ``//`` start; one
    trailing ``/`` is removed; then the path is normalized as RFC 2396 does. Case, port,
    query and fragment survive. The rewrite is not idempotent, so apply it once.
    """
    s = _col(c)
    s = F.replace(s, F.lit("https:"), F.lit("http:"))
    for junk in ("www.", " ", "<br/>", "<br>", '"'):
        s = F.replace(s, F.lit(junk), F.lit(""))
    s = bound(s, lambda x: F.when(x.startswith("//"), F.concat(F.lit("http:"), x)).otherwise(x))
    s = bound(s, lambda x: F.when(x.endswith("/"), F.left(x, F.length(x) - 1)).otherwise(x))
    return bound(s, normalize_uri)
