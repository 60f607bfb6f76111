"""Text cleaning and tokenization expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"
TOKEN_PATTERN = r"[\p{L}\p{Nd}_]+"


def strip(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"[{WHITESPACE}]+", " "))


def keep_alphanumeric(text: Column) -> Column:
    """Remove all characters except letters, decimal digits and spaces."""
    return F.regexp_replace(text, r"[^\p{L}\p{Nd} ]+", "")


def split_alphanumeric_words(text: Column) -> Column:
    """Remove symbols, lowercase the text and split it on spaces, so "don't" becomes "dont"."""
    return F.array_remove(
        F.split(F.lower(keep_alphanumeric(F.coalesce(text, F.lit("")))), " "), ""
    )


def tokens(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters, digits and underscores, so "don't" yields two tokens."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.lower)


def clean_ocr_text(text: Column) -> Column:
    """Replace each run of OCR noise characters with a single space. Null is treated as an empty string."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"""[^\p{L}\p{N}_'"!?.,]+""", " ")
    )
