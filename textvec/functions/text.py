"""Text expressions: fingerprints, platform names, model-input templates,
field truncation and blank checks. All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textvec.functions._col import as_col

# Platform codes of the seven social platforms and their names.
PLATFORM_NAMES: dict[int, str] = {
    1008: "知乎",
    1012: "抖音",
    1013: "微博",
    1014: "微信",
    1022: "B站",
    1026: "快手",
    1027: "小红书",
}

# Model-input templates, full-width punctuation and no spaces.
# Copy: platform, industry, brand, cleaned content.
PLATFORM_TEMPLATE = "{platform}平台的文案，来自{industry}行业的{brand}品牌营销内容：{content}"
# Articles: brand list, title, cleaned content.
TITLED_TEMPLATE = "{brands}品牌营销文案，标题：{title}。内容：{content}"

# How a missing value is written into a template (as Python writes None).
NULL_TEXT = "None"

# Field limits of the vector collection, in code points.
TITLE_LIMIT = 200
CONTENT_LIMIT = 500
ID_LIMIT = 200


def content_fingerprint(col: Column | str) -> Column:
    """MD5 of the text's UTF-8 bytes as 32 lower-case hex digits; NULL stays NULL.

    The text is used as it stands: no trimming, case folding or normalising.
    """
    return F.md5(as_col(col))


def decode_source(col: Column | str, mapping: dict[int, str] | None = None) -> Column:
    """Platform name of a platform code; unknown codes and NULL give NULL."""
    mapping = PLATFORM_NAMES if mapping is None else mapping
    pairs = []
    for code, name in mapping.items():
        pairs += [F.lit(code), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), as_col(col))


def is_known_source(col: Column | str, mapping: dict[int, str] | None = None) -> Column:
    """True when the code is one of the known platforms (NULL is not)."""
    mapping = PLATFORM_NAMES if mapping is None else mapping
    return F.coalesce(as_col(col).isin(list(mapping)), F.lit(False))


def render_template(template: str, **fields: Column | str) -> Column:
    """Fill ``{name}`` slots of ``template`` with columns, natively.

    A NULL value is written as ``None`` and values are inserted exactly as
    stored, so the result is never NULL.
    """
    parts: list[Column] = []
    rest = template
    while rest:
        start = rest.find("{")
        if start < 0:
            parts.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            parts.append(F.lit(rest[:start]))
        value = as_col(fields[rest[start + 1 : end]]).cast("string")
        parts.append(F.coalesce(value, F.lit(NULL_TEXT)))
        rest = rest[end + 1 :]
    return F.concat(*parts)


def render_platform_text(
    platform: Column | str, industry: Column | str, brand: Column | str, content: Column | str
) -> Column:
    """Copy model input: platform, industry, brand and cleaned content."""
    return render_template(PLATFORM_TEMPLATE, platform=platform, industry=industry, brand=brand, content=content)


def render_titled_text(brands: Column | str, title: Column | str, content: Column | str) -> Column:
    """Article model input: brand list, title and cleaned content."""
    return render_template(TITLED_TEMPLATE, brands=brands, title=title, content=content)


def truncate_text(col: Column | str, limit: int) -> Column:
    """Cut text longer than ``limit`` code points to its first ``limit - 1``.

    This matches the loader the collection was filled by: 500 characters stay
    500, 501 become 499. NULL stays NULL and nothing is trimmed.
    """
    c = as_col(col)
    return F.when(F.length(c) > limit, F.substring(c, 1, limit - 1)).otherwise(c)


def is_blank(col: Column | str) -> Column:
    """True when the text is NULL or only Unicode white space (newlines included)."""
    c = as_col(col)
    return c.isNull() | c.rlike(r"(?U)\A\s*\z")
