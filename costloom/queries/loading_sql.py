"""DuckDB SQL equivalents of the queries in ``queries.loading``."""

from costloom.queries.shared_sql import (
    FOLDER_DATE,
    RAW_FIELDS,
    STAGED_FIELDS,
    STAGED_RECORDS,
)

INGEST_NEW_FILES = f"""
SELECT filename, count(*) AS raw_rows, max(file_row) AS last_file_row, false AS newly_loaded
FROM cost_raw GROUP BY filename
UNION ALL
SELECT filename, count(*), max(file_row), true
FROM {STAGED_RECORDS} ANTI JOIN cost_raw USING (filename) GROUP BY filename
"""

INGEST_WHOLE_FILES = f"""
SELECT filename, count(file_row) FILTER (doc IS NULL) AS malformed_records,
    min(file_row) FILTER (doc IS NULL) AS first_bad_row,
    malformed_records > 0 AS rejected, if(malformed_records > 0, 0, count(file_row)) AS loaded_rows
FROM export_files LEFT JOIN {STAGED_FIELDS} USING (filename) GROUP BY filename
"""

UPSERT_RELOADED_RECORDS = f"""
SELECT filename, file_row, ingest_ts, count(DISTINCT ingest_ts) OVER record AS load_count, usage_date, cost_usd
FROM {RAW_FIELDS}
WINDOW record AS (PARTITION BY filename, file_row)
QUALIFY row_number() OVER (record ORDER BY ingest_ts DESC) = 1
"""

LIST_EXPORTS = f"""
SELECT filename, {FOLDER_DATE} AS folder_date, strlen(body) AS size_bytes, md5(body) AS body_md5, modified_ts
FROM export_files
"""

DUPLICATE_EXPORTS = r"""
SELECT filename, first(filename) OVER (PARTITION BY body ORDER BY modified_ts, filename) AS original_filename,
    strlen(body) AS size_bytes
FROM export_files WHERE regexp_matches(body, '[^ \t\r\n]')
QUALIFY filename <> original_filename
"""

DOUBLED_RAW_FILES = f"""
WITH loads AS (
    SELECT filename, ingest_ts, list_sort(list(DISTINCT (file_row, raw_json))) AS content,
        count(*) AS load_rows, sum(cost_usd) AS load_cost
    FROM {RAW_FIELDS} GROUP BY filename, ingest_ts HAVING count(raw_json) > 0
)
SELECT filename, original_filename, sum(load_rows)::BIGINT AS raw_rows, sum(load_cost) AS doubled_cost
FROM (
    SELECT *, first(filename) OVER (PARTITION BY content ORDER BY ingest_ts, filename) AS original_filename FROM loads
)
WHERE filename <> original_filename GROUP BY ALL
"""

LOAD_STATUS = """
SELECT count(*) AS staged_files, count(*) FILTER (loaded) AS loaded_files,
    count(*) FILTER (NOT loaded) AS pending_files,
    coalesce(sum(strlen(body)) FILTER (NOT loaded), 0)::BIGINT AS pending_bytes,
    min(modified_ts) FILTER (NOT loaded) AS oldest_pending_ts,
    (SELECT count(*) FROM cost_raw) AS raw_rows, (SELECT max(ingest_ts) FROM cost_raw) AS last_ingest_ts
FROM (SELECT *, filename IN (SELECT filename FROM cost_raw) AS loaded FROM export_files)
"""

LOAD_RECONCILIATION = f"""
WITH staged AS (
    SELECT filename, count(file_row) AS staged_records
    FROM export_files LEFT JOIN {STAGED_RECORDS} USING (filename) GROUP BY filename
), landed AS (
    SELECT filename, count(*) AS n, count(DISTINCT file_row) AS positions FROM cost_raw GROUP BY filename
)
SELECT filename, staged_records, coalesce(n, 0) AS raw_rows, coalesce(positions, 0) AS raw_positions,
    CASE WHEN staged_records IS NULL THEN 'not_staged'
        WHEN staged_records = raw_rows AND raw_rows = raw_positions THEN 'ok'
        WHEN raw_rows = 0 THEN 'pending' ELSE 'mismatch' END AS verdict
FROM staged FULL JOIN landed USING (filename)
"""

RAW_ROW_COUNT = "SELECT count(*) AS raw_rows FROM cost_raw"

RECENT_RAW = "SELECT filename, file_row, raw_json FROM cost_raw ORDER BY ingest_ts DESC, filename, file_row LIMIT 5"

LATE_ARRIVAL_PROFILE = """
SELECT *, sum(line_count) OVER (vendor ORDER BY lag_days) / sum(line_count) OVER vendor AS arrived_share
FROM (
    SELECT cloud_vendor, (ingest_ts::DATE - usage_date)::INT AS lag_days, count(*) AS line_count,
        sum(cost_usd) AS total_cost
    FROM cost_lines WHERE usage_date IS NOT NULL GROUP BY ALL
)
WINDOW vendor AS (PARTITION BY cloud_vendor)
"""

RAW_FAULTS = f"""
FROM (
    SELECT ingest_ts, filename, file_row, unnest([
        CASE WHEN NOT is_object THEN 'no_record' WHEN usage_date IS NULL THEN 'bad_date' END,
        CASE WHEN usage_qty IS NULL AND json_type(doc, '$.usage_qty') <> 'NULL' THEN 'bad_qty' END,
        CASE WHEN cost_usd IS NULL AND json_type(doc, '$.cost_usd') <> 'NULL' THEN 'bad_cost' END
    ]) AS fault
    FROM {RAW_FIELDS}
) WHERE fault IS NOT NULL
"""

RAW_SCHEMA_DRIFT = f"""
WITH sections AS (
    SELECT ingest_ts, unnest(['record', 'tags']) AS section, unnest([doc, doc -> '$.tags']) AS part
    FROM {RAW_FIELDS}
)
SELECT section, member.key AS json_key,
    CASE WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(member.type)
        ELSE 'number' END AS json_type,
    count(*) AS record_count, min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM (FROM sections WHERE json_type(part) = 'OBJECT'), LATERAL json_each(part) member
GROUP BY ALL
"""

RAW_TAG_SPEND = f"""
SELECT tag.key AS tag_key, tag.value ->> '$' AS tag_value, count(*) AS record_count, sum(cost_usd) AS total_cost
FROM (FROM {RAW_FIELDS} WHERE json_type(doc, '$.tags') = 'OBJECT'), LATERAL json_each(doc, '$.tags') tag
WHERE tag.type <> 'NULL' GROUP BY ALL
"""

MISFILED_RECORDS = f"""
SELECT folder_date, usage_date, count(*) AS record_count, count(DISTINCT filename) AS file_count,
    sum(cost_usd) AS total_cost
FROM (SELECT *, {FOLDER_DATE} AS folder_date FROM {RAW_FIELDS})
WHERE usage_date IS NOT NULL AND folder_date IS DISTINCT FROM usage_date GROUP BY ALL
"""
