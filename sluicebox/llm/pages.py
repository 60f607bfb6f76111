"""Extract web page features for language identification: visible text, declared language and URL components."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that hold code rather than text, and elements that hold boilerplate rather than main content.
RAW_ELEMENTS = ("script", "style")
BOILERPLATE_ELEMENTS = ("nav", "footer")

# Common second-level labels under country-code TLDs, as in example.co.uk.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def extract_visible_text(html: Column) -> Column:
    """Strip tags, comments, entities, scripts, styles and boilerplate elements from an HTML page.

    As in a browser, an unclosed comment, script or style extends to the end of the page. The text of a boilerplate
    element that is not closed before the next element of the same type is kept, since its end is unknown.
    """
    raw_tags, boilerplate_tags = (
        "|".join(names) for names in (RAW_ELEMENTS, BOILERPLATE_ELEMENTS)
    )
    hidden_pattern = rf"<!--.*?(?:-->|\z)|<({raw_tags})(?=[\s/>]).*?(?:</\1\s*>|\z)"
    boilerplate_pattern = (
        rf"<({boilerplate_tags})(?=[\s/>])(?>.*?(?=</?\2[\s/>]))</\2\s*>"
    )
    return F.regexp_replace(
        html, rf"(?is){hidden_pattern}|{boilerplate_pattern}|<[^<>]*>|&#?\w+;", " "
    )


def extract_declared_language(html: Column) -> Column:
    """Return the primary language subtag from ``<html lang>``, then from a content-language ``<meta>``, else null."""
    code_pattern = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
    patterns = (
        rf"(?i)<html\b[^<>]*?\blang{code_pattern}",
        rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\bcontent{code_pattern}",
    )
    return F.lower(
        F.coalesce(
            *(
                F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
                for pattern in patterns
            )
        )
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info, port or trailing dot, or null if it has no host."""
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])",
        1,
    )
    return F.nullif(host, F.lit(""))


def extract_domain(host: Column) -> Column:
    """Return the registered domain of a host. A host without dots is returned unchanged."""
    return F.regexp_extract(
        host,
        rf"(?:^|\.)([^.]*(?:\.(?:{'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}|\.[^.]*)?)$",
        1,
    )


def extract_tld(host: Column) -> Column:
    """Return the top-level domain of a host, or an empty string for an IP address or a host without dots."""
    return F.regexp_extract(host, r"\.([^.\d][^.]*)$", 1)
