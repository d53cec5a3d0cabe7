"""Reference SQL (DuckDB dialect) for the landing-line jobs and reports.

Each constant states, over a view ``record_lines``, what the query of the
same name in ``recordflow.plans.landing`` returns. They serve as test
oracles; the jobs themselves never run them.
"""

# Lines with their key (text before the first comma) and version (last DEL
# field after trailing DELs are dropped).
_LINES = """
WITH l AS (
  SELECT file_path, byte_offset, line,
         split_part(line, ',', 1) AS k,
         list_last(string_split(rtrim(line, chr(127)), chr(127))) AS v
  FROM record_lines)
"""

# Legacy shard hash of a key: h = 1, then 31 * h + signed byte, 32-bit wrap.
_SHARD = """
(list_reduce(
   list_transform(range(0, octet_length(encode({k}))),
     lambda i: (('0x' || substr(hex({k}), 2 * i + 1, 2))::INTEGER
                - CASE WHEN ('0x' || substr(hex({k}), 2 * i + 1, 2))::INTEGER > 127 THEN 256 ELSE 0 END)::BIGINT),
   lambda acc, b: (((acc * 31 + b) % 4294967296) + 4294967296) % 4294967296,
   1::BIGINT) % 2147483648) % {n}
"""

DEDUP_LINES_LAST_SQL = _LINES + """
SELECT k AS rec_key, arg_max(line, (file_path, byte_offset)) AS line FROM l GROUP BY k
"""

DEDUP_LINES_LATEST_SQL = _LINES + """
SELECT k AS rec_key, line, v AS version FROM l
QUALIFY row_number() OVER (PARTITION BY k ORDER BY v DESC, file_path, byte_offset) = 1
"""

DEDUP_LINES_LATEST_SEQUENCE_FILE_SQL = _LINES + """
SELECT k AS rec_key, '' AS seq_key, line AS seq_value FROM l
QUALIFY row_number() OVER (PARTITION BY k ORDER BY v DESC, file_path, byte_offset) = 1
"""

TEXT_TO_PARQUET_SQL = _LINES + """
, s AS (SELECT k, arg_max(line, (file_path, byte_offset)) AS line FROM l GROUP BY k),
  p AS (SELECT string_split(rtrim(line, ','), ',') AS f FROM s)
SELECT f[1] AS x, f[2] AS y, f[3] AS z FROM p WHERE len(f) >= 3
"""

MAP_ONLY_KEYED_LINES_SQL = _LINES + """
SELECT file_path, byte_offset, k || chr(9) || line AS out_line FROM l
"""

MULTI_FORMAT_EXPORT_SQL = _LINES + """
SELECT k AS rec_key, arg_max(line, (file_path, byte_offset)) AS line, true AS in_all FROM l GROUP BY k
"""

SHARD_BY_KEY_SQL = _LINES + """
, keys AS (SELECT DISTINCT k FROM l),
  sh AS (SELECT k, (""" + _SHARD.format(k="k", n=16) + """)::INTEGER AS shard FROM keys)
SELECT k AS rec_key, shard, row_number() OVER (PARTITION BY shard ORDER BY k) AS rank FROM sh
"""

SHARD_BALANCE_REPORT_SQL = _LINES + """
, s AS (SELECT k, arg_max(line, (file_path, byte_offset)) AS line FROM l GROUP BY k)
SELECT (""" + _SHARD.format(k="k", n=16) + """)::INTEGER AS shard, count(*) AS keys,
       CAST(sum(octet_length(encode(line)) + 2) AS BIGINT) AS bytes
FROM s GROUP BY 1
"""

KEY_LINES_SQL = _LINES + "SELECT file_path, byte_offset, k AS rec_key FROM l"

LINE_VERSIONS_SQL = _LINES + "SELECT file_path, byte_offset, v AS version FROM l"

VERSION_FORMAT_AUDIT_SQL = _LINES + """
SELECT CASE
  WHEN NOT contains(rtrim(line, chr(127)), chr(127)) THEN 'none'
  WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'datetime'
  WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'date'
  WHEN regexp_full_match(v, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN 'slash_date'
  WHEN regexp_full_match(v, '[0-9]+') THEN 'digits'
  ELSE 'other' END AS format, count(*) AS lines
FROM l GROUP BY 1
"""

DEDUP_LATEST_PARSED_TIME_SQL = _LINES + """
, t AS (SELECT *, CASE
    WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(v, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(v, '%Y-%m-%d') END AS vt FROM l)
SELECT k AS rec_key, line, vt AS version_time FROM t
QUALIFY row_number() OVER (PARTITION BY k ORDER BY vt DESC NULLS LAST, file_path, byte_offset) = 1
"""

SNAPSHOT_AS_OF_SQL = _LINES + """
SELECT k AS rec_key, line, v AS version FROM l WHERE v <= '2016-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY k ORDER BY v DESC, file_path, byte_offset) = 1
"""

KEY_VERSION_HISTORY_SQL = _LINES + """
SELECT k AS rec_key, list_sort(list_distinct(list(v))) AS versions, count(*) AS lines FROM l GROUP BY k
"""

RECORD_HISTORY_TO_PARQUET_SQL = _LINES + """
, s AS (SELECT k, v, arg_min(line, (file_path, byte_offset)) AS line FROM l GROUP BY k, v)
SELECT k AS rec_key, v AS valid_from, lead(v) OVER (PARTITION BY k ORDER BY v) AS valid_to, line FROM s
"""

LATE_VERSION_ROWS_SQL = _LINES + """
, s AS (SELECT *, max(v) OVER (PARTITION BY k ORDER BY file_path, byte_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM l)
SELECT file_path, byte_offset, k AS rec_key, v AS version, seen AS seen_version FROM s WHERE v < seen
"""

LAST_LATEST_DISAGREEMENT_SQL = _LINES + """
, a AS (SELECT k, arg_max(line, (file_path, byte_offset)) AS last_line,
               arg_max((file_path, byte_offset), (file_path, byte_offset)) AS last_pos FROM l GROUP BY k),
  b AS (SELECT k, line AS latest_line, (file_path, byte_offset) AS latest_pos FROM l
        QUALIFY row_number() OVER (PARTITION BY k ORDER BY v DESC, file_path, byte_offset) = 1)
SELECT a.k AS rec_key, last_line, latest_line, last_line = latest_line AS same_text
FROM a JOIN b USING (k) WHERE last_pos <> latest_pos
"""

VERSION_TIE_KEYS_SQL = _LINES + """
, m AS (SELECT k, max(v) AS mv FROM l GROUP BY k)
SELECT l.k AS rec_key, m.mv AS version, count(*) AS tied_lines, count(DISTINCT line) AS distinct_texts
FROM l JOIN m ON l.k = m.k AND l.v = m.mv GROUP BY l.k, m.mv HAVING count(*) >= 2
"""

DAILY_CHANGE_SET_SQL = _LINES + """
, d AS (SELECT *, CAST(regexp_extract(file_path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS day FROM l),
  days AS (SELECT DISTINCT day FROM d),
  snap AS (SELECT days.day AS at_day, d.k, d.file_path, d.byte_offset, d.line FROM days JOIN d ON d.day <= days.day
           QUALIFY row_number() OVER (PARTITION BY days.day, d.k ORDER BY d.v DESC, d.file_path, d.byte_offset) = 1),
  seq AS (SELECT *, lag(file_path) OVER (PARTITION BY k ORDER BY at_day) AS pf,
                    lag(byte_offset) OVER (PARTITION BY k ORDER BY at_day) AS po FROM snap)
SELECT at_day AS day, k AS rec_key, CASE WHEN pf IS NULL THEN 'insert' ELSE 'update' END AS change, line
FROM seq WHERE pf IS NULL OR pf <> file_path OR po <> byte_offset
"""

DUPLICATE_KEY_REPORT_SQL = _LINES + """
SELECT k AS rec_key, count(*) AS line_count, count(DISTINCT line) AS distinct_lines,
       count(DISTINCT file_path) AS file_count
FROM l GROUP BY k HAVING count(*) >= 2
"""

EXACT_DUPLICATE_LINES_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT file_path) AS files FROM record_lines GROUP BY line HAVING count(*) >= 2
"""

DEDUP_YIELD_BY_FILE_SQL = _LINES + """
, s AS (SELECT k, arg_max(file_path, (file_path, byte_offset)) AS fp FROM l GROUP BY k)
SELECT f.file_path, f.lines, coalesce(c.n, 0) AS survivors
FROM (SELECT file_path, count(*) AS lines FROM l GROUP BY 1) f
LEFT JOIN (SELECT fp, count(*) AS n FROM s GROUP BY 1) c ON c.fp = f.file_path
"""

TOP_KEYS_BY_LINES_SQL = _LINES + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, k) AS INTEGER) AS rank, k AS rec_key, n AS line_count
FROM (SELECT k, count(*) AS n FROM l GROUP BY k) ORDER BY n DESC, k LIMIT 20
"""

KEY_VARIANT_COLLISIONS_SQL = _LINES + """
, per AS (SELECT k, count(*) AS n FROM l GROUP BY k)
SELECT lower(trim(k, ' ' || chr(9))) AS norm_key, list_sort(list(k)) AS variants, CAST(sum(n) AS BIGINT) AS lines
FROM per GROUP BY 1 HAVING count(*) >= 2
"""

NORMALIZED_CONTENT_DUPLICATES_SQL = _LINES + """
SELECT k AS rec_key, trim(regexp_replace(lower(line), '[ \t]+', ' ', 'g'), ' ') AS norm_line,
       count(DISTINCT line) AS variants, count(*) AS lines
FROM l GROUP BY 1, 2 HAVING count(DISTINCT line) >= 2
"""

INCREMENTAL_DEDUP_UPSERT_SQL = _LINES + """
SELECT k AS rec_key, line, v AS version,
       CAST(regexp_extract(file_path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS day
FROM l QUALIFY row_number() OVER (PARTITION BY k ORDER BY v DESC, file_path, byte_offset) = 1
"""

READ_TEXT_LINES_SQL = "SELECT file_path, byte_offset, line FROM record_lines"

DEDUP_LINES_SHARDED_SQL = _LINES + """
SELECT k AS rec_key, arg_max(line, (file_path, byte_offset)) AS line,
       (""" + _SHARD.format(k="k", n=16) + """)::INTEGER AS shard
FROM l GROUP BY k
"""

LATEST_LINES_TO_PARQUET_SQL = """
WITH v AS (
  SELECT *, string_split(line, ',')[1] AS rec_key, rtrim(line, chr(127)) AS body FROM record_lines),
s AS (
  SELECT *, row_number() OVER (PARTITION BY rec_key ORDER BY string_split(body, chr(127))[-1] DESC, file_path, byte_offset) AS n,
         string_split(string_split(line, chr(127))[1], ',') AS p FROM v)
SELECT rec_key, p[2] AS name, p[3] AS attr,
       CASE WHEN contains(body, chr(127)) THEN string_split(body, chr(127))[-1] ELSE '' END AS modified
FROM s WHERE n = 1 AND len(p) >= 3
"""
