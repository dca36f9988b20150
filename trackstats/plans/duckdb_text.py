"""DuckDB spellings of the lenient text parsing, for the reference SQL that
tests compare the jobs against. They accept exactly what
:mod:`trackstats.functions.parsing` accepts."""

from __future__ import annotations

DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
INTEGER = r"'^[+-]?[0-9]+(\.[0-9]*)?$'"


def trim(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def to_float(c: str) -> str:
    t = trim(c)
    return f"CASE WHEN regexp_full_match({t}, {DECIMAL}) THEN TRY_CAST({t} AS FLOAT) END"


def to_double(c: str) -> str:
    t = trim(c)
    return f"CASE WHEN regexp_full_match({t}, {DECIMAL}) THEN TRY_CAST({t} AS DOUBLE) END"


def to_long(c: str) -> str:
    t = trim(c)
    return (
        f"CASE WHEN regexp_full_match({t}, {INTEGER}) "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


def double_to_long(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN TRY_CAST(trunc({c}) AS BIGINT) END"


def argmax3(a: str, d: str, e: str) -> str:
    g = f"greatest({a}, {d}, {e})"
    return (
        f"CASE WHEN {a} = {g} THEN 'acousticness' WHEN {d} = {g} THEN 'danceability' "
        f"WHEN {e} = {g} THEN 'energy' END"
    )
