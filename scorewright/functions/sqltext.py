"""Helpers that write plain SQL text for the reference queries.

The reference queries state what a job returns in the simplest shape
(filter, group, join) so they check the merged aggregations independently.
They are standard SQL run against the same input tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence


def q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def lit(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def ratio(a: str, b: str) -> str:
    """IEEE division with explicit zero-denominator branches."""
    return (
        f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL "
        f"WHEN ({b}) <> 0 THEN CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) "
        f"WHEN ({a}) > 0 THEN CAST('inf' AS DOUBLE) WHEN ({a}) < 0 THEN CAST('-inf' AS DOUBLE) ELSE NULL END)"
    )


def no_nan(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


def stat(column: str, name: str, floating: bool) -> str:
    c = q(column)
    if name == "min":
        return f"min({c})"
    if name == "max":
        return f"max({c})"
    if name == "mean":
        return no_nan(f"avg({c})")
    if name == "sum":
        if floating:
            return no_nan(f"coalesce(sum({c}), 0.0)")
        return f"CAST(coalesce(sum({c}), 0) AS BIGINT)"
    if name == "var":
        return no_nan(f"var_samp({c})")
    if name == "size":
        return "count(*)"
    if name == "nunique":
        return f"count(DISTINCT {c})"
    raise ValueError(name)


def spec_select(spec: Mapping[str, Sequence[str]], prefix: str, floating: set[str]) -> list[str]:
    return [
        f"{stat(c, s, c in floating)} AS {q(prefix + c + '_' + s.upper())}"
        for c, stats in spec.items()
        for s in stats
    ]


def long_from_wide(wide_sql: str, table: str, key: str = "SK_ID_CURR") -> str:
    """One row per (key, feature) of a wide query, values as doubles."""
    return (
        f"SELECT {lit(table)} AS \"table\", {key}, feature, CAST(value AS DOUBLE) AS value "
        f"FROM (SELECT {key}, CAST(COLUMNS(* EXCLUDE ({key})) AS DOUBLE) FROM ({wide_sql}) AS w0) AS w "
        f"UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE ({key}))))"
    )


def shares_sql(table: str, columns: Sequence[str], prefix: str, key: str = "SK_ID_CURR") -> str:
    """Per key and level (nulls as 'nan'), the share of the key's rows."""
    levels = " UNION ALL ".join(
        f"SELECT DISTINCT {lit(c)} AS c, CAST({q(c)} AS VARCHAR) AS v FROM {table} WHERE {q(c)} IS NOT NULL "
        f"UNION ALL SELECT {lit(c)}, NULL"
        for c in columns
    )
    hits = " UNION ALL ".join(
        f"SELECT {key}, {lit(c)} AS c, CAST({q(c)} AS VARCHAR) AS v, count(*) AS m FROM {table} "
        f"WHERE {key} IS NOT NULL GROUP BY 1, 2, 3"
        for c in columns
    )
    return f"""
WITH lv AS ({levels}),
k AS (SELECT {key}, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY 1),
h AS ({hits})
SELECT k.{key}, {lit(prefix)} || lv.c || '_' || coalesce(lv.v, 'nan') || '_MEAN' AS feature,
       CAST(CAST(coalesce(h.m, 0) AS DOUBLE) / k.n AS DOUBLE) AS share
FROM k CROSS JOIN lv LEFT JOIN h ON h.{key} = k.{key} AND h.c = lv.c AND h.v IS NOT DISTINCT FROM lv.v
"""
