"""HTML text as a row of tags and comments, found in time linear in the page.

Tags end where the HTML standard ends them: a ``>`` inside a quoted attribute value does not
count, and quotes anywhere else are ordinary characters. A quote that is never closed belongs to
an unquoted value. Nothing is tried twice, so no page can stall a scan.
"""

from __future__ import annotations

import re
import sys
from html import unescape

from pyspark import cloudpickle

# Ship this module's code with the UDFs so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements whose content is text, whatever it looks like.
TEXT_ELEMENTS = ("script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes")

_VALUE = r"\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|[\"']?+([^\s>]*+))"
_NAME = r"[^\s/>][^\s/>=]*+"
_ATTRIBUTE = re.compile(rf"({_NAME})(?:{_VALUE})?+")
_UNNAMED = re.sub(r"\((?=\[)", "(?:", _VALUE)

# A comment, a declaration, section or nameless end tag, or a tag: its slash, its name, its attributes, and its end.
# At the end of the page each of them may lack its end.
MARKUP = re.compile(
    r"<!--(?:-?+>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_NAME}(?:{_UNNAMED})?+)*+)(>|\Z)",
    re.DOTALL,
)

# In an attribute, a name without its semicolon is a reference only if no letter, digit or "=" follows.
_REFERENCE = re.compile(r"&(?:#\d+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z][a-zA-Z0-9]*+(?:;|(?!=)))")
_TEXT_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in TEXT_ELEMENTS}


def attributes(text: str) -> dict[str, str]:
    """Attributes of a tag by lower-case name, decoded; the first of a name counts, and one without a value is empty."""
    found: dict[str, str] = {}
    for name, double, single, bare in _ATTRIBUTE.findall(text):
        if (name := name.lower()) not in found:
            value = double or single or bare
            found[name] = _REFERENCE.sub(lambda m: unescape(m[0]), value) if "&" in value else value
    return found


def text_end(name: str, html: str, at: int) -> int:
    """Where the text of an element such as ``script`` ends: at its end tag or with the page."""
    end = _TEXT_END[name].search(html, at)
    return end.start() if end else len(html)
