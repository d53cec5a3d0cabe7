"""Reference SQL (DuckDB dialect) for the typed-record jobs and reports.

Each constant states, over a view ``typed_lines``, what the query of the
same name in ``recordflow.plans.typed`` returns; they serve as test oracles.
"""

# Typed lines split on TAB after trailing empty fields are dropped, with the
# parsed id (null unless sign-and-ASCII-digits within 64 bits) and reason.
_PARSED = """
WITH f AS (
  SELECT file_path, byte_offset, line, string_split(rtrim(line, chr(9)), chr(9)) AS p FROM typed_lines),
t AS (
  SELECT *, CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS id FROM f),
r AS (
  SELECT *, CASE WHEN id IS NULL THEN 'id' WHEN len(p) < 3 THEN 'fields' END AS reason FROM t)
"""

RECORDS_TO_SEQUENCE_FILE_SQL = _PARSED + """
SELECT id, arg_max(line, (file_path, byte_offset)) AS line FROM r WHERE reason IS NULL GROUP BY id
"""

PARSE_TYPED_RECORDS_SQL = _PARSED + """
SELECT file_path, byte_offset, id, p[2] AS name, p[3] AS description FROM r WHERE reason IS NULL
"""

TYPED_RECORD_REJECTS_SQL = _PARSED + """
SELECT file_path, byte_offset, line, reason FROM r WHERE reason IS NOT NULL
"""

TYPED_REJECT_SUMMARY_SQL = _PARSED + """
SELECT CAST(strptime(regexp_extract(file_path, 'run=([0-9]{8})/', 1), '%Y%m%d') AS DATE) AS run, reason, count(*) AS lines
FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
"""

TYPED_ID_SPELLING_COLLISIONS_SQL = _PARSED + """
SELECT id, list_sort(list(DISTINCT p[1])) AS spellings, count(*) AS lines
FROM r WHERE reason IS NULL GROUP BY id HAVING count(DISTINCT p[1]) >= 2
"""

TYPED_RECORDS_TO_PARQUET_SQL = _PARSED + """
SELECT id, arg_max(p[2], (file_path, byte_offset)) AS name, arg_max(p[3], (file_path, byte_offset)) AS description
FROM r WHERE reason IS NULL GROUP BY id
"""

INCREMENTAL_TYPED_RECORDS_UPSERT_SQL = _PARSED + """
SELECT id, arg_max(line, (file_path, byte_offset)) AS line,
       arg_max(CAST(strptime(regexp_extract(file_path, 'run=([0-9]{8})/', 1), '%Y%m%d') AS DATE), (file_path, byte_offset)) AS run
FROM r WHERE reason IS NULL GROUP BY id
"""

RECORD_JOB_LINE_REPORT_SQL = _PARSED + """
SELECT file_path, byte_offset,
       CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN (file_path, byte_offset) = max((file_path, byte_offset)) FILTER (reason IS NULL) OVER (PARTITION BY id) THEN 'stored'
            ELSE 'replaced' END AS outcome,
       CASE WHEN reason IS NULL THEN id END AS id, reason
FROM r
"""

_DROPS_PARSED = _PARSED.replace("typed_lines", "export_drops")

LATEST_RECORDS_TO_SEQUENCE_FILE_SQL = _DROPS_PARSED + """
, v AS (SELECT *, string_split(rtrim(line, chr(127)), chr(127))[-1] AS version FROM r WHERE reason IS NULL)
SELECT id, line, version FROM v
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, file_path, byte_offset) = 1
"""

TYPED_RECORDS_LATEST_BY_RUN_SQL = _DROPS_PARSED + """
, v AS (
  SELECT *, CAST(try_strptime(regexp_extract(file_path, '(?:^|/)run=([0-9]{8})/', 1), '%Y%m%d') AS DATE) AS run
  FROM r WHERE reason IS NULL)
SELECT id, line, run FROM v
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run DESC NULLS LAST, file_path DESC, byte_offset DESC) = 1
"""

SEQUENCE_ARCHIVES_TO_PARQUET_SQL = _DROPS_PARSED + """
, v AS (
  SELECT *, CAST(try_strptime(regexp_extract(file_path, '(?:^|/)run=([0-9]{8})/', 1), '%Y%m%d') AS DATE) AS run
  FROM r WHERE reason IS NULL)
SELECT id, p[2] AS name, string_split(p[3], chr(127))[1] AS description, run FROM v
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run DESC NULLS LAST, file_path DESC, byte_offset DESC) = 1
"""
