"""Building blocks of the DuckDB SQL that states what the queries return:
the stand-in models and the distance, written as SQL expressions."""

from __future__ import annotations

from textvec.functions.text import PLATFORM_NAMES

TOKEN_REGEX = "[一-鿿]|[0-9a-zß-ɏ]+"
COPY_COLUMNS = "dwd_content_id, source, text, content_clean, brandName, className"


def tokens_sql(col: str) -> str:
    return f"regexp_extract_all(lower({col}), '{TOKEN_REGEX}')"


def lexicon_p_sql(col: str) -> str:
    toks = tokens_sql(col)
    share = (
        f"(CASE WHEN len({toks}) = 0 THEN 0.0 ELSE "
        f"len(list_filter({toks}, lambda t: t IN ('the', 'and', 'of')))::DOUBLE / len({toks}) END)"
    )
    return f"(1.0 / (1.0 + exp(4.1 - 80.0 * {share})))"


def lexicon_label_sql(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL THEN NULL WHEN {lexicon_p_sql(col)} >= 0.5 THEN '0' ELSE '1' END)"


def lexicon_score_sql(col: str) -> str:
    p = lexicon_p_sql(col)
    return f"(CASE WHEN {col} IS NULL THEN NULL ELSE greatest({p}, 1.0 - {p}) END)"


def platform_sql(col: str = "source") -> str:
    cases = " ".join(f"WHEN {code} THEN '{name}'" for code, name in PLATFORM_NAMES.items())
    return f"(CASE {col} {cases} END)"


def known_source_sql(col: str = "source") -> str:
    return f"coalesce({col} IN ({', '.join(str(c) for c in PLATFORM_NAMES)}), false)"


def confident_sql(label: str = "label", score: str = "score") -> str:
    return f"coalesce({label} = '0' AND ({score} > 0.95 OR isnan({score})), false)"


def none_sql(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), 'None')"


def platform_text_sql() -> str:
    return (
        f"({none_sql(platform_sql())} || '平台的文案，来自' || {none_sql('className')} || '行业的' || "
        f"{none_sql('brandName')} || '品牌营销内容：' || {none_sql('content_clean')})"
    )


def titled_text_sql() -> str:
    return (
        f"({none_sql('brand_bame_list')} || '品牌营销文案，标题：' || {none_sql('title')} || '。内容：' || "
        f"{none_sql('content_clean')})"
    )


def cut_sql(col: str, limit: int) -> str:
    return f"(CASE WHEN length({col}) > {limit} THEN substr({col}, 1, {limit - 1}) ELSE {col} END)"


def sq_dist_sql(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip({a}::DOUBLE[], {b}::DOUBLE[]), lambda p: (p[1] - p[2]) * (p[1] - p[2])))"


def valid_vector_sql(col: str, dim: int = 768) -> str:
    return (
        f"({col} IS NOT NULL AND len({col}) = {dim} AND "
        f"list_bool_and(list_transform({col}, lambda x: x IS NOT NULL AND isfinite(x))))"
    )


def blank_sql(col: str) -> str:
    return rf"({col} IS NULL OR regexp_full_match({col}, '[\s\x{{85}}\p{{Z}}\x{{0B}}]*'))"


def hash_embed_ctes(source: str, text: str, dim: int = 768) -> str:
    """CTEs ``_src`` (the source rows with a row key) and ``_emb`` (those rows
    with ``embedding``, the hashing encoder of ``text``)."""
    return f"""
_src AS (SELECT *, row_number() OVER () AS _rk, {text} AS _t FROM ({source})),
_tok AS (SELECT _rk, unnest(list_distinct({tokens_sql('_t')})) AS w FROM _src),
_hv AS (SELECT _rk, ('0x' || substr(md5(w), 1, 8))::BIGINT AS h FROM _tok),
_sl AS (SELECT _rk, ((h // 2) % {dim})::INT AS slot, sum(1 - 2 * (h % 2))::DOUBLE AS v FROM _hv GROUP BY _rk, slot),
_nm AS (SELECT _rk, sqrt(sum(v * v)) AS n, map_from_entries(list(struct_pack(k := slot, v := v))) AS m
        FROM _sl GROUP BY _rk),
_emb AS (SELECT _src.*, list_transform(range({dim}), lambda i: CASE WHEN _nm.n > 0
           THEN coalesce(_nm.m[i::INT], 0.0) / _nm.n ELSE 0.0 END) AS embedding
         FROM _src LEFT JOIN _nm USING (_rk))
"""
