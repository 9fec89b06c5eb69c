"""Linear-time HTML tokenizer that tolerates malformed markup."""

import html
import re
from collections.abc import Iterator

START = "start"
END = "end"
TEXT = "text"
RAW = "raw"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# End-tag patterns for elements whose content is neither parsed as markup nor treated as page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"|'[^']*+')? )*+) >?
        | !-- (?: -?> | .*? (?:--!?>|\Z) )
        | [!?/] [^>]*+ >?
    )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHARREF_PATTERN = re.compile(r"(?<=&#)[0-9]{9,}")


def tokenize_html(source: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(kind, tag, content)`` tokens, with tag names lowercased.

    ``content`` is a start tag's attribute string, or text that has not been unescaped. Comments and
    declarations are skipped. A ``RAW`` token holds a whole script, title or similar element.
    """
    pos = 0
    while match := _MARKUP_PATTERN.search(source, pos):
        if match.start() > pos:
            yield TEXT, "", source[pos : match.start()]
        (closing_slash, tag, attrs), pos = match.groups(), match.end()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            yield END, tag, ""
        elif tag not in _RAW_TEXT_END_PATTERNS:
            yield START, tag, attrs
        elif not attrs.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(source, pos)
            yield RAW, tag, source[pos : end_match.start()]
            pos = end_match.end()
    if pos < len(source):
        yield TEXT, "", source[pos:]


def parse_attributes(content: str) -> dict[str, str]:
    """Parse a start tag's attributes by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(content))
    return {name.lower(): unescape("".join(value)) for name, *value in matches}


def unescape(text: str) -> str:
    """Decode character references. Out-of-range numeric references of any length become U+FFFD."""
    if "&#" in text:
        text = _LONG_CHARREF_PATTERN.sub(
            lambda match: match[0].lstrip("0")[:8] or "0", text
        )
    return html.unescape(text)


def normalize_whitespace(text: str) -> str:
    """Trim the text and collapse each run of whitespace into a single space."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )
