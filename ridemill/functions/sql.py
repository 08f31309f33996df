"""DuckDB SQL equivalents of the column expressions, used by the other ``sql`` modules."""

DECIMAL_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"

_TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]+",
    "double": DECIMAL_NUMBER,
    "timestamp": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def to_amount_sql(column: str, amount_type: str = "DECIMAL(18,2)") -> str:
    """Return SQL that rounds a double to ``amount_type`` via its decimal string representation."""
    decimal_expr = f"TRY_CAST({column}::VARCHAR AS DECIMAL(38,20))"
    return f"TRY_CAST({decimal_expr} AS {amount_type})"


def month(column: str) -> str:
    """Return SQL that truncates a timestamp to the first day of its month."""
    return f"date_trunc('month', {column})::DATE"


def seconds_between_sql(
    start: str = "pickup_datetime", end: str = "dropoff_datetime"
) -> str:
    """Return SQL for the whole seconds between two timestamps, truncated toward zero."""
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def parse_strict_sql(text: str, type_name: str) -> str:
    """Return SQL that parses text as the Spark type ``type_name``, or null if malformed."""
    sql_type = type_name.removesuffix("_ntz")
    if sql_type == "string":
        return text
    matches_format = f"regexp_full_match({text}, '{_TYPE_PATTERNS[sql_type]}')"
    return f"CASE WHEN {matches_format} THEN TRY_CAST({text} AS {sql_type}) END"


def parse_lenient_integer_sql(text: str) -> str:
    """Return SQL that rounds an optionally space-padded decimal string to the nearest integer."""
    return f"""
        CASE WHEN regexp_full_match({text}, ' *{DECIMAL_NUMBER} *')
            THEN TRY_CAST(TRY_CAST(trim({text}) AS DECIMAL(38,0)) AS BIGINT) END"""


def payment_label(code: str) -> str:
    """Return SQL that maps a payment code to its label."""
    labels = "['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip']"
    return f"CASE WHEN {code} BETWEEN 1 AND 6 THEN {labels}[{code}] ELSE 'EMPTY' END"


def percentile(value: str, percent: int) -> str:
    """Return SQL for the nearest-rank percentile, at rank ``ceil(count * percent / 100)``."""
    return f"list({value} ORDER BY {value})[(count(*) * {percent} + 99) // 100]"


def short_base_id(base: str) -> str:
    """Return SQL that formats a base number as a prefixed hex id."""
    number = (
        f"nullif(regexp_extract({base}[2:], '^ *([0-9]{{1,18}}) *$', 1), '')::BIGINT"
    )
    return f"printf('%s/%03x', if({number} % 7 = 0, 's', 'e'), {number})"
