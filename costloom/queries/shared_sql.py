"""Shared DuckDB SQL fragments, deliberately implemented independently of the Spark jobs."""

LIST_COST = """round(usage_qty::DECIMAL(28, 4) * CASE usage_type
    WHEN 'compute_hours' THEN 0.08 WHEN 'storage_gb_month' THEN 0.02 WHEN 'requests' THEN 0.000002
    WHEN 'data_transfer_gb' THEN 0.09 WHEN 'iops' THEN 0.00001 WHEN 'log_ingest_gb' THEN 0.15
    ELSE 0.05 END, 6)"""

PRICED_USAGE = f"(SELECT *, {LIST_COST} AS cost_usd FROM usage_lines)"
ACCOUNT_LINES = "(FROM cost_lines WHERE account_id IS NOT NULL)"


def iso_date(text_expr: str) -> str:
    """Build an expression that strictly parses a yyyy-MM-dd date, yielding NULL for invalid input."""
    return rf"""CASE WHEN regexp_full_match({text_expr}, '\d{{4}}-\d\d-\d\d') AND NOT starts_with({text_expr}, '0000')
        THEN try_cast({text_expr} AS DATE) END"""


FOLDER_DATE = iso_date("regexp_extract(filename, '^exports/dt=([^/]*)/', 1)")


def rounded_quotient(numerator: str, denominator: str, scale: int = 2) -> str:
    """Build a division expression that rounds half away from zero.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    dividend, divisor = (
        f"(({amount}) * 1000000)::HUGEINT" for amount in (numerator, denominator)
    )
    unscaled = (
        f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"(sign({dividend}) * sign({divisor}) * ({unscaled}))::DECIMAL(30, 0) * {10**-scale:.{scale}f}"


def scored_days(
    relation: str = "cost_lines",
    series: str = "",
    lookback: int = 7,
    threshold_pct: int = 170,
) -> str:
    """Build a subquery of daily cost per series, with its trailing baseline, spike ratio and spike flag."""
    group_keys, partition_clause = (
        (f"{series},", f"PARTITION BY {series}") if series else ("", "")
    )
    return f"""(
        SELECT *,
            baseline_sum / baseline_days AS trailing_avg_7d,
            (total_cost * baseline_days * 1000000)::HUGEINT / (nullif(baseline_sum, 0) * 1000000)::HUGEINT
                AS spike_ratio,
            coalesce(baseline_sum <> 0
                AND sign(baseline_sum) * (total_cost * baseline_days * 100 - baseline_sum * {threshold_pct}) >= 0,
                false) AS is_spike
        FROM (
            SELECT {group_keys} usage_date, count(*) AS line_count, sum(cost_usd) AS total_cost,
                sum(sum(cost_usd)) OVER earlier AS baseline_sum,
                count(sum(cost_usd)) OVER earlier AS baseline_days,
                min(usage_date) OVER earlier AS baseline_start
            FROM {relation} WHERE usage_date IS NOT NULL GROUP BY {group_keys} usage_date
            WINDOW earlier AS ({partition_clause} ORDER BY usage_date ROWS {lookback} PRECEDING EXCLUDE CURRENT ROW)
        )
    )"""


ACCOUNT_DAYS = scored_days(ACCOUNT_LINES, "account_id")
TOP_ANOMALY_DAY = f"(FROM {scored_days()} WHERE is_spike ORDER BY spike_ratio DESC, usage_date DESC LIMIT 1)"


def with_parsed_json(relation: str, json_col: str = "raw_json") -> str:
    """Build a subquery that parses ``json_col`` into ``doc`` (strict) and ``lenient`` (allows duplicate keys).

    Both are NULL for malformed JSON. DuckDB's parser accepts NaN and trailing commas, so those are rejected explicitly.
    """
    strings_blanked = rf"""regexp_replace({json_col}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return rf"""(
        SELECT *,
            CASE WHEN (SELECT count(*) = count(DISTINCT (node.parent, node.key)) FROM json_tree(lenient) node)
                THEN lenient END AS doc
        FROM (
            SELECT *, CASE WHEN json_valid({json_col}) AND NOT regexp_matches({strings_blanked}, '(?i)nan|inf|,\s*[\]}}]')
                THEN {json_col} END::JSON AS lenient
            FROM {relation}
        )
    )"""


def _parse_amount(field_name: str, scale: int) -> str:
    text_expr = f"(doc ->> '$.{field_name}')"
    return rf"""CASE WHEN regexp_full_match({text_expr}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
        THEN try_cast(round(try_cast({text_expr} AS DECIMAL(38, 20)), {scale}) AS DECIMAL(18, {scale})) END"""


_DATE_TEXT = "(doc ->> '$.usage_date')"
_TEXT_FIELDS = (
    "account_id",
    "cloud_vendor",
    "service",
    "region",
    "resource_id",
    "usage_type",
    "unit",
    "currency",
)


def with_fields(raw_relation: str = "cost_raw") -> str:
    """Build a subquery that adds ``doc``, ``is_object`` and the fourteen typed record fields to raw rows."""
    text_exprs = [f"doc ->> '$.{name}' AS {name}" for name in _TEXT_FIELDS]
    tag_exprs = [
        f"doc ->> '$.tags.{name}' AS {name}" for name in ("team", "env", "app")
    ]
    return rf"""(
        SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
            CASE WHEN regexp_full_match({_DATE_TEXT}, '\d{{4}}-\d\d-\d\d|(\d\d/\d\d/|\d\d-[A-Za-z]{{3}}-)\d{{4}}')
                AND NOT contains({_DATE_TEXT}, '0000')
                THEN try_strptime({_DATE_TEXT}, ['%Y-%m-%d', '%m/%d/%Y', '%d-%b-%Y'])::DATE END AS usage_date,
            {_parse_amount("usage_qty", 4)} AS usage_qty,
            {_parse_amount("cost_usd", 6)} AS cost_usd,
            {", ".join(text_exprs + tag_exprs)}
        FROM {with_parsed_json(raw_relation)}
    )"""


_DOCUMENTS = r"""(
    FROM (
        SELECT filename, unnest(texts) AS text, generate_subscripts(texts, 1) AS line_no
        FROM (SELECT filename, if(multiline, [body], string_split(body, chr(10))) AS texts FROM export_files)
    ) WHERE regexp_matches(text, '[^ \t\r\n]')
)"""

STAGED_RECORDS = f"""(
    SELECT filename, row_number() OVER (PARTITION BY filename ORDER BY line_no, element_no) AS file_row, raw_json
    FROM (
        SELECT filename, line_no, unnest(texts) AS raw_json, generate_subscripts(texts, 1) AS element_no
        FROM (
            SELECT *, if(json_type(lenient) = 'ARRAY', json_extract(lenient, '$[*]')::VARCHAR[], [text]) AS texts
            FROM {with_parsed_json(_DOCUMENTS, "text")}
        )
    )
)"""

RAW_FIELDS = with_fields()
STAGED_FIELDS = with_fields(STAGED_RECORDS)
