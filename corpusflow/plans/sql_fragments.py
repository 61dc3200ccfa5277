"""DuckDB expressions shared by the reference SQL of the jobs (used by the tests as oracles).

Each is a template over one column name; the whole statements live beside each job.
"""

WS = r"[ \t\n\r\f\x0B]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def labels_sql(col: str) -> str:
    """Comma-split, trimmed, non-empty labels; [] for null."""
    trim = f"regexp_replace(x, '^{WS}+|{WS}+$', '', 'g')"
    return (
        f"coalesce(list_filter(list_transform(string_split({col}, ','), lambda x: {trim}), "
        f"lambda x: x <> ''), []::VARCHAR[])"
    )


def alnum_tokens_sql(col: str) -> str:
    cleaned = f"regexp_replace({col}, '[^A-Za-z0-9_ \\t\\n\\r\\f\\x0B]', '', 'g')"
    return f"coalesce(list_filter(regexp_split_to_array({cleaned}, '{WS}+'), lambda x: x <> ''), []::VARCHAR[])"


def lower_tokens_sql(col: str) -> str:
    lowered = f"translate({col}, '{UPPER}', '{LOWER}')"
    return f"coalesce(list_filter(regexp_split_to_array({lowered}, '{WS}+'), lambda x: x <> ''), []::VARCHAR[])"


def raw_tokens_sql(col: str) -> str:
    return f"coalesce(regexp_extract_all({col}, '[^ \\t\\n\\r\\f]+'), []::VARCHAR[])"
