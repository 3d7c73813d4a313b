"""Native column expressions (no Python at run time)."""

from textvec.functions.lists import clean_tag_items, filter_list_items, parse_bracket_list, parse_json_list
from textvec.functions.predictions import first_prediction, prediction_pair
from textvec.functions.text import (
    CONTENT_LIMIT,
    ID_LIMIT,
    PLATFORM_NAMES,
    TITLE_LIMIT,
    content_fingerprint,
    decode_source,
    is_blank,
    is_known_source,
    render_platform_text,
    render_template,
    render_titled_text,
    truncate_text,
)
from textvec.functions.vectors import EMBEDDING_DIM, all_finite, is_valid_vector, l2_distance, vector_problem

__all__ = [
    "CONTENT_LIMIT",
    "EMBEDDING_DIM",
    "ID_LIMIT",
    "PLATFORM_NAMES",
    "TITLE_LIMIT",
    "all_finite",
    "clean_tag_items",
    "decode_source",
    "filter_list_items",
    "first_prediction",
    "is_blank",
    "is_known_source",
    "is_valid_vector",
    "l2_distance",
    "parse_bracket_list",
    "parse_json_list",
    "prediction_pair",
    "render_platform_text",
    "render_template",
    "truncate_text",
    "vector_problem",
]
