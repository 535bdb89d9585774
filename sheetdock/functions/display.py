"""Format cell values as a spreadsheet application displays them in the US English locale.

Number formats are translated into patterns for Spark's ``format_number`` and ``date_format``.
Supports positive, negative, zero and text sections, literals, currency symbols, grouping,
scaling, percentages, exponents, dates, times and elapsed times. Colours and alignment are
ignored. Any other format, such as one with fractions, conditions or fractional seconds, is
flagged as unsupported, and its cells fall back to their unformatted text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetdock.functions.sql import literal

# Built-in number formats, which workbooks reference by id only (ECMA-376).
BUILT_IN_FORMATS = {
    0: "General",
    1: "0",
    2: "0.00",
    3: "#,##0",
    4: "#,##0.00",
    9: "0%",
    10: "0.00%",
    11: "0.00E+00",
    12: "# ?/?",
    13: "# ??/??",
    14: "m/d/yyyy",
    15: "d-mmm-yy",
    16: "d-mmm",
    17: "mmm-yy",
    18: "h:mm AM/PM",
    19: "h:mm:ss AM/PM",
    20: "h:mm",
    21: "h:mm:ss",
    22: "m/d/yyyy h:mm",
    37: "#,##0 ;(#,##0)",
    38: "#,##0 ;[Red](#,##0)",
    39: "#,##0.00;(#,##0.00)",
    40: "#,##0.00;[Red](#,##0.00)",
    45: "mm:ss",
    46: "[h]:mm:ss",
    47: "mm:ss.0",
    48: "##0.0E+0",
    49: "@",
}

# Maps date format tokens to Spark datetime patterns. "m" and "mm" mean minutes rather than months
# when they follow hours or precede seconds.
DATE_TOKENS = {
    "y": "yy",
    "yy": "yy",
    "yyy": "yyyy",
    "yyyy": "yyyy",
    "m": "M",
    "mm": "MM",
    "mmm": "MMM",
    "mmmm": "MMMM",
    "d": "d",
    "dd": "dd",
    "ddd": "EEE",
    "dddd": "EEEE",
    "h": "H",
    "hh": "HH",
    "s": "s",
    "ss": "ss",
    "am/pm": "a",
    "mmmmm": "MMM",
    "a/p": "a",
}

_LITERAL_PATTERN = r'"[^"]*"|\[[^\]]*\]|[\\_*].'
_SECTION_PATTERN = rf"((?:{_LITERAL_PATTERN}|[^;])*+);"
_DIGITS_PATTERN = r"(?:[0#?][0#?,]*+(?:\.[0#?]*+)?|\.[0#?]++),*+(?:e[+-]0++)?"
_TOKEN_PATTERN = rf"(?is){_LITERAL_PATTERN}|general|am/pm|a/p|y++|m++|d++|h++|s++|{_DIGITS_PATTERN}|."


def _map_sql(mapping: dict) -> str:
    return (
        f"map({', '.join(f'{literal(k)}, {literal(v)}' for k, v in mapping.items())})"
    )


def _literal_text_sql(token: str) -> str:
    """Build SQL that renders a literal (non-placeholder) token."""
    return rf"""
        CASE left({token}, 1)
            WHEN '"' THEN trim(BOTH '"' FROM {token})
            WHEN '[' THEN regexp_extract({token}, r'\A\[\$([^\]-]*)', 1)
            WHEN '\\' THEN substr({token}, 2)
            WHEN '_' THEN ' '
            WHEN '*' THEN ''
            ELSE {token} END"""


def _scientific_format_sql(number: str, pattern: str) -> str:
    return rf"regexp_replace(format_number({number}, {pattern}), r'E(?!-)', 'E+')"


def _general_format_sql(number: str) -> str:
    """Build SQL for the General format: up to 11 characters, otherwise scientific notation."""
    integer_digits = f"greatest(CAST(floor(log10({number})) AS INT) + 1, 1)"
    fixed_point = (
        f"format_number({number}, concat('0.', repeat('#', 10 - {integer_digits})))"
    )
    in_range = f"{number} = 0 OR ({number} >= 1e-9 AND {number} < 1e11)"
    scientific = _scientific_format_sql(number, "'0.#####E00'")
    return f"IF({in_range}, trim(TRAILING '.' FROM {fixed_point}), {scientific})"


def _number_pattern_sql(placeholders: str) -> str:
    """Build SQL that derives an always-valid ``format_number`` pattern from placeholder counts."""
    integer_part = rf"regexp_extract({placeholders}, r'\A[0#?,]*', 0)"
    fraction_part = rf"regexp_extract({placeholders}, r'\.([0#?]*)', 1)"
    min_digits = f"length(regexp_replace({integer_part}, r'\\A[^0]*|,', ''))"
    width = f"length(replace({integer_part}, ','))"
    grouping_pattern = (
        f"lpad(repeat('0', {min_digits}), greatest({min_digits}, 4), '#')"
    )
    min_decimals = rf"length(regexp_extract({fraction_part}, '.*0', 0))"
    return rf"""concat(
        IF({integer_part} RLIKE ',[0#?]' AND {placeholders} NOT ILIKE '%e%',
           regexp_replace({grouping_pattern}, r'(?=...\z)', ','),
           lpad(repeat('0', {min_digits}), greatest({width}, 1), '#')),
        IF(contains({placeholders}, '.'), '.', ''),
        rpad(repeat('0', {min_decimals}), length({fraction_part}), '#'),
        IF({placeholders} ILIKE '%e%', 'E' || regexp_extract({placeholders}, r'0+\z', 0), ''))"""


def _digit_group_sql(number: str) -> str:
    """Build SQL for an integer's digits at token ``i`` of a format with multiple digit groups.

    Groups are filled from right to left, and the leftmost group takes any remaining digits.
    """
    width_template = "length(array_join(filter({}, g -> g RLIKE r'\\A[0#?]'), ''))"
    width_before = width_template.format("slice(tokens, 1, i)")
    width_after = width_template.format("slice(tokens, i + 2, size(tokens))")
    min_digits = "length(regexp_extract(array_join(groups, ''), '0.*', 0))"
    pattern = f"lpad(repeat('0', {min_digits}), greatest({min_digits}, 1), '#')"
    reversed_digits = f"reverse(format_number(round({number}), {pattern}))"
    return f"reverse(substr({reversed_digits}, {width_after} + 1, IF({width_before} = 0, 400, length(t))))"


def _format_digits_sql(number: str, placeholders: str) -> str:
    """Build SQL that formats a non-negative number with digit placeholders such as ``#,##0.00``."""
    pattern = _number_pattern_sql(placeholders)
    scale = rf"length(regexp_extract({placeholders}, r'\.([0#?]*)', 1))"
    # Round half away from zero on the decimal value to avoid floating-point representation error.
    decimal_value = f"try_cast({number} AS decimal(38,15))"
    factor = f"try_cast(pow(10, {scale}) AS BIGINT)"
    scaled = f"try_cast(try_multiply({decimal_value}, {factor}) AS decimal(38))"
    rounded = f"coalesce(double({scaled}) / pow(10, {scale}), {number})"
    scientific = _scientific_format_sql(number, pattern)
    return f"IF({placeholders} ILIKE '%e%', {scientific}, format_number({rounded}, {pattern}))"


def _date_token_sql(timestamp: str, serial_days: str) -> str:
    """Build SQL that renders the date token ``t`` at index ``i`` of ``tokens``."""
    prefix = "lower(array_join(slice(tokens, 1, i), ''))"
    suffix = "lower(array_join(slice(tokens, i + 2, size(tokens)), ''))"
    is_minute = rf"""lower(t) IN ('m', 'mm')
        AND ({prefix} RLIKE r'h\]?[^a-z]*\z' OR {suffix} RLIKE r'\A[^a-z]*s')"""
    pattern = f"""
        CASE WHEN {is_minute} THEN lower(t)
             WHEN lower(t) IN ('h', 'hh') AND section RLIKE '(?i)am/pm|a/p' THEN lower(t)
             ELSE try_element_at({_map_sql(DATE_TOKENS)}, lower(t)) END"""
    seconds_per_unit = (
        "CASE lower(substr(t, 2, 1)) WHEN 'h' THEN 3600 WHEN 'm' THEN 60 ELSE 1 END"
    )
    elapsed = (
        f"string(CAST(round({serial_days} * 86400) AS BIGINT) div {seconds_per_unit})"
    )
    return rf"""
        CASE WHEN t RLIKE r'(?i)\A\[(h+|m+|s+)\]\z'
                 THEN lpad({elapsed}, greatest(length(t) - 2, length({elapsed})), '0')
             WHEN lower(t) IN ('mmmmm', 'a/p') THEN left(date_format({timestamp}, {pattern}), 1)
             ELSE coalesce(date_format({timestamp}, {pattern}), {_literal_text_sql("t")}) END"""


def with_displayed_text(cells_df: DataFrame) -> DataFrame:
    """Add ``number_format``, ``displayed_text`` and ``is_supported`` from a detailed ``cell`` struct."""
    built_in_format = f"try_element_at({_map_sql(BUILT_IN_FORMATS)}, cell.format_id)"
    percent_factor = "pow(100, size(filter(tokens, t -> t = '%')))"
    thousands_divisor = (
        r"pow(1000, length(regexp_extract(coalesce(digits, ''), r'(,*)\z', 1)))"
    )
    number_token_sql = f"""
        CASE WHEN lower(t) = 'general' OR t = '@' THEN {_general_format_sql("magnitude")}
             WHEN size(groups) > 1 AND array_contains(groups, t) THEN {_digit_group_sql("magnitude")}
             WHEN t = digits THEN {_format_digits_sql("magnitude", "digits")}
             ELSE {_literal_text_sql("t")} END"""
    text_token_sql = f"IF(t = '@', cell.text, {_literal_text_sql('t')})"
    is_known_token = f"t NOT RLIKE '(?i)^[ymdhs]' OR map_contains_key({_map_sql(DATE_TOKENS)}, lower(t))"

    def render_tokens(token_sql: str) -> str:
        return f"array_join(transform(tokens, (t, i) -> {token_sql}), '')"

    def parse_unless_general(parse_sql: str) -> str:
        return f"IF(number_format = 'General', array('General'), {parse_sql})"

    column_exprs = {
        "number_format": f"coalesce(cell.format_code, {built_in_format}, 'General')",
        "sections": parse_unless_general(
            f"regexp_extract_all(concat(number_format, ';'), r'{_SECTION_PATTERN}', 1)"
        ),
        "section_no": """
            CASE WHEN cell.number IS NULL THEN least(size(sections) - 1, 3)
                 WHEN cell.number < 0 AND size(sections) > 1 THEN 1
                 WHEN cell.number = 0 AND size(sections) > 2 THEN 2
                 ELSE 0 END""",
        "section": "get(sections, section_no)",
        "tokens": parse_unless_general(
            f"regexp_extract_all(section, r'{_TOKEN_PATTERN}', 0)"
        ),
        "groups": r"filter(tokens, t -> t RLIKE r'\A\.?[0#?]')",
        "digits": "get(groups, 0)",
        "magnitude": f"abs(cell.number) * {percent_factor} / {thousands_divisor}",
        "instant": r"""IF(cell.number IS NOT NULL AND cell.text RLIKE r'\A\d{4}-',
                          try_cast(cell.text AS timestamp_ntz), NULL)""",
        "is_supported": rf"""
            CASE WHEN cell.number IS NULL THEN true
                 WHEN number_format RLIKE r'\[[<>=]' THEN false
                 WHEN instant IS NOT NULL THEN size(groups) = 0 AND forall(tokens, t -> {is_known_token})
                 WHEN exists(tokens, t -> t RLIKE '(?i)^[ymdhs/]') THEN false
                 ELSE size(groups) < 2 OR array_join(groups, '') RLIKE r'\A[0#?]+\z' END""",
        "shown": f"""
            CASE WHEN cell.error IS NOT NULL THEN cell.error
                 WHEN NOT is_supported THEN cell.text
                 WHEN instant IS NOT NULL THEN {render_tokens(_date_token_sql("instant", "cell.number"))}
                 WHEN cell.number IS NOT NULL THEN {render_tokens(number_token_sql)}
                 WHEN array_contains(tokens, '@') THEN {render_tokens(text_token_sql)}
                 ELSE cell.text END""",
        "displayed_text": """
            IF(is_supported AND cell.number < 0 AND section_no = 0 AND shown RLIKE '[1-9]',
               '-' || shown, shown)""",
    }
    df = cells_df
    for name, sql in column_exprs.items():
        df = df.withColumn(name, F.expr(sql))
    return df.select(
        *cells_df.columns, "number_format", "displayed_text", "is_supported"
    )
