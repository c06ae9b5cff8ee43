"""DuckDB SQL fragments that state the column functions independently.

The reference SQL of the queries is built from these, so that each query can
be checked against a second engine over the same stored tables.
"""

WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"


def trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def rtrim_sql(x: str) -> str:
    return f"regexp_replace({x}, '{WS}+$', '')"


def price_sql(x: str) -> str:
    t = trim_sql(x)
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]{{1,4}})?') THEN TRY_CAST({t} AS DECIMAL(14,4)) END)"


def volume_sql(x: str) -> str:
    t = trim_sql(x)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def day_sql(x: str) -> str:
    t = trim_sql(x)
    full = f"(CASE WHEN length({t}) = 10 THEN {t} || ' 00:00:00' ELSE {t} END)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN CAST(TRY_STRPTIME({full}, '%Y-%m-%d %H:%M:%S') AS DATE) END)"
    )


def utc_date_sql(x: str) -> str:
    return f"CAST(timezone('UTC', {x}) AS DATE)"


def cap_sql(price: str, shares: str) -> str:
    return f"CAST(trunc({price} * CAST({shares} AS DECIMAL(20,0))) AS BIGINT)"


def points_sql(cap: str, divisor: int = 1_000_000) -> str:
    d = divisor
    return f"(CASE WHEN {cap} >= 0 THEN {cap} // {d} ELSE -((-({cap}) + {d - 1}) // {d}) END)"


def change_sql(current: str, prior: str, scale: str = "DECIMAL(14,4)") -> str:
    return f"CAST(round_even({current} - {prior}, 2) AS {scale})"


def form_encode_sql(x: str) -> str:
    """Form encoding from DuckDB's RFC 3986 encoding: a space is '+', '*' is
    kept and '~' is escaped."""
    return f"replace(replace(replace(url_encode({x}), '%20', '+'), '%2A', '*'), '~', '%7E')"
