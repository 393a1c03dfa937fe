"""Text rules of ``hazardlens.functions.text`` written as DuckDB SQL.

Used to state, in independent SQL, what the Spark jobs must return.
"""

# White space trimmed at both ends of a text, Unicode included.
WS = (r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
      r"\x{202F}\x{205F}\x{3000}]")


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def iso_date(expr: str) -> str:
    t = trim(expr)
    return (f"(CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)")


def decimal(expr: str) -> str:
    t = trim(expr)
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def lenient_whole(expr: str) -> str:
    return f"coalesce(CAST(trunc({decimal(expr)}) AS BIGINT), 0)"


def integer(expr: str, type_: str = "BIGINT") -> str:
    t = trim(expr)
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS {type_}) END)"


def month_number(expr: str) -> str:
    key = f"lower(substr({trim(expr)}, 1, 3))"
    return (f"(CASE {key} WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 "
            f"WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 "
            f"WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 "
            f"WHEN 'dec' THEN 12 END)")
