"""Column expressions that extract the host and visible text of a web page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)

# HTML elements that begin or end a line.
BLOCK_TAG_NAMES = (
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 head "
    "header hr li main nav ol p pre section table td th title tr ul"
).split()
HIDDEN_CONTENT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script\s*>|\z)|style\b.*?(?:</style\s*>|\z))"
BLOCK_TAG_PATTERN = rf"(?i)</?(?:{'|'.join(BLOCK_TAG_NAMES)})\b[^<>]*>"
OTHER_TAG_PATTERN = r"<[/!?]?[A-Za-z][^<>]*>"

# Common HTML entities. The ampersand comes last to avoid double decoding.
HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    return F.nullif(F.lower(F.regexp_extract(url, HOST_PATTERN, 1)), F.lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Strip markup, scripts, styles and comments, returning text with one line per block and no blank lines."""
    text = F.regexp_replace(
        F.regexp_replace(
            F.regexp_replace(html, HIDDEN_CONTENT_PATTERN, ""), BLOCK_TAG_PATTERN, "\n"
        ),
        OTHER_TAG_PATTERN,
        "",
    )
    for entity, character in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.btrim(F.regexp_replace(text, r"\n[ \t\r\n]+", "\n"), F.lit(" \t\r\n"))
