"""Reference SQL for the catalog queries, in DuckDB's dialect.

Each constant states, over views ``drive_days``, ``snapshot_files`` and
``run_requests``, what the query of the same name in ``catalog`` returns. The
statements are written from the rules, independently of the DataFrame code
(joins with the member listing where the DataFrame code filters each line by
its own key, recursion where it folds an array), so a test comparing the two
checks both. ``SQL_BY_QUERY`` maps query names to statements.
"""

from __future__ import annotations

# Shared chain: member listing -> discovery -> file dates -> lines of read
# files -> bad files -> raw rows -> valid -> deduplicated -> cleaned.
CHAIN = r"""
WITH members AS (
  SELECT DISTINCT archive, file_path FROM snapshot_files
), discovered AS (
  SELECT archive, file_path, regexp_extract(file_path, '[^/]*$') AS file_name
  FROM members
  WHERE NOT contains(archive, '/') AND suffix(archive, '.zip')
    AND NOT list_contains(string_split(file_path, '/'), '__MACOSX')
    AND suffix(file_path, '.csv')
), dated AS (
  SELECT archive, file_path, file_name,
         CASE WHEN regexp_matches(split_part(file_name, '.', 1), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN CAST(try_strptime(split_part(file_name, '.', 1), '%Y-%m-%d') AS DATE) END AS file_date
  FROM discovered
), windowed AS (
  SELECT archive, file_path, file_date FROM dated
  WHERE file_date BETWEEN DATE '2019-01-01' AND DATE '2023-09-30'
), read_lines AS (
  SELECT d.archive, d.file_path, w.file_date, d.date_field, d.failure AS failure_original,
         NULLIF(d.serial_number, '') AS serial_number, NULLIF(d.model, '') AS model,
         NULLIF(d.failure, '') AS failure_text,
         CASE WHEN regexp_matches(d.failure, '^ *[+-]?[0-9]+ *$')
              THEN TRY_CAST(trim(d.failure) AS INTEGER) END AS failure_int
  FROM drive_days d JOIN windowed w ON d.archive = w.archive AND d.file_path = w.file_path
), line_problems AS (
  SELECT archive, file_path,
         CASE WHEN failure_original IS NULL THEN 'short_line'
              WHEN failure_text IS NOT NULL AND failure_int IS NULL THEN 'bad_failure'
              WHEN length(serial_number) > 255 OR length(model) > 255 THEN 'too_long' END AS reason
  FROM read_lines
), rejects AS (
  SELECT archive, file_path, min(reason) AS reason FROM line_problems
  WHERE reason IS NOT NULL GROUP BY archive, file_path
), accepted AS (
  SELECT r.* FROM read_lines r
  WHERE NOT EXISTS (SELECT 1 FROM rejects b WHERE b.archive = r.archive AND b.file_path = r.file_path)
), raw AS (
  SELECT archive, file_path, file_date AS date, serial_number, model, failure_int AS failure
  FROM accepted
), complete AS (
  SELECT date, serial_number, model, failure FROM raw
  WHERE date IS NOT NULL AND serial_number IS NOT NULL AND model IS NOT NULL AND failure IS NOT NULL
), valid AS (
  SELECT * FROM complete WHERE failure IN (0, 1)
), deduped AS (
  SELECT DISTINCT date, serial_number, model, failure FROM valid
), cleaned AS (
  SELECT date, model, CAST(failure AS BIGINT) AS failure FROM deduped
), branded AS (
  SELECT date, model, failure, CAST(year(date) AS INTEGER) AS year,
         CASE WHEN starts_with(model, 'CT') THEN 'Crucial'
              WHEN starts_with(model, 'DELLBOSS') THEN 'Dell BOSS'
              WHEN starts_with(model, 'HGST') THEN 'HGST'
              WHEN starts_with(model, 'Seagate') THEN 'Seagate'
              WHEN starts_with(model, 'ST') THEN 'Seagate'
              WHEN starts_with(model, 'TOSHIBA') THEN 'Toshiba'
              WHEN starts_with(model, 'WDC') THEN 'Western Digital'
              ELSE 'Others' END AS brand
  FROM cleaned
), extent AS (
  SELECT min(date) AS min_date, max(date) AS max_date FROM raw
), intervals AS (
  WITH RECURSIVE steps(start_date, max_date) AS (
    SELECT min_date, max_date FROM extent WHERE min_date IS NOT NULL
    UNION ALL
    SELECT CAST(start_date + INTERVAL 1 MONTH AS DATE), max_date FROM steps
    WHERE CAST(start_date + INTERVAL 1 MONTH AS DATE) <= max_date
  )
  SELECT start_date, CAST(start_date + INTERVAL 1 MONTH AS DATE) AS end_date FROM steps
), yearly AS (
  SELECT year, brand, CAST(sum(failure) AS BIGINT) AS drive_failures
  FROM branded GROUP BY year, brand
)
"""

FILE_DISCOVERY = CHAIN + "SELECT archive, file_path, file_name FROM discovered"

ARCHIVE_JUNK_FILTER = CHAIN + """
SELECT archive, file_path FROM members
WHERE NOT list_contains(string_split(file_path, '/'), '__MACOSX')
"""

DATE_FROM_FILE_NAME = CHAIN + """
SELECT archive, file_path,
       CASE WHEN regexp_matches(split_part(regexp_extract(file_path, '[^/]*$'), '.', 1),
                                '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
            THEN CAST(try_strptime(split_part(regexp_extract(file_path, '[^/]*$'), '.', 1), '%Y-%m-%d') AS DATE)
       END AS file_date
FROM members WHERE suffix(file_path, '.csv')
"""

INGEST_DATE_WINDOW = CHAIN + "SELECT archive, file_path, file_date FROM windowed"

BAD_FILE_NAMES = CHAIN + "SELECT archive, file_path, file_name FROM dated WHERE file_date IS NULL"

FILE_ORDER = CHAIN + """
SELECT archive, file_path,
       CAST(row_number() OVER (ORDER BY left(file_name, 10), archive, file_path) AS BIGINT) AS position
FROM discovered
"""

LATE_FILES = CHAIN + """
, arrivals AS (
  SELECT archive, file_path, min(arrived_at) AS arrived_at FROM snapshot_files GROUP BY archive, file_path
)
SELECT w.archive, w.file_path, w.file_date, a.arrived_at,
       CAST(floor((epoch_us(a.arrived_at) - epoch_us(CAST(w.file_date AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS lag_days
FROM windowed w JOIN arrivals a ON w.archive = a.archive AND w.file_path = a.file_path
WHERE epoch_us(a.arrived_at) - epoch_us(CAST(w.file_date AS TIMESTAMP)) > 3 * 86400000000
"""

FAILURE_CAST = """
SELECT archive, file_path, failure,
       CASE WHEN regexp_matches(failure, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(failure) AS INTEGER) END AS failure_int,
       CASE WHEN failure IS NULL THEN NULL
            WHEN failure = '' THEN false
            ELSE (CASE WHEN regexp_matches(failure, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(failure) AS INTEGER) END) IS NULL
       END AS bad
FROM drive_days
"""

EMPTY_TO_NULL = """
SELECT archive, file_path, NULLIF(serial_number, '') AS serial_number, NULLIF(model, '') AS model
FROM drive_days
"""

DATE_FORMAT_FILTER = """
SELECT archive, file_path, date_field FROM drive_days
WHERE regexp_matches(date_field, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
"""

CLASSIFY_BRAND = """
SELECT model,
       CASE WHEN starts_with(model, 'CT') THEN 'Crucial'
            WHEN starts_with(model, 'DELLBOSS') THEN 'Dell BOSS'
            WHEN starts_with(model, 'HGST') THEN 'HGST'
            WHEN starts_with(model, 'Seagate') THEN 'Seagate'
            WHEN starts_with(model, 'ST') THEN 'Seagate'
            WHEN starts_with(model, 'TOSHIBA') THEN 'Toshiba'
            WHEN starts_with(model, 'WDC') THEN 'Western Digital'
            ELSE 'Others' END AS brand
FROM (SELECT DISTINCT model FROM drive_days WHERE model IS NOT NULL)
"""

REJECTED_FILES = CHAIN + "SELECT archive, file_path, reason FROM rejects"

REJECT_BAD_FILES = CHAIN + """
SELECT d.archive, d.file_path, d.serial_number, d.model, d.failure
FROM drive_days d JOIN windowed w ON d.archive = w.archive AND d.file_path = w.file_path
WHERE NOT EXISTS (SELECT 1 FROM rejects b WHERE b.archive = d.archive AND b.file_path = d.file_path)
"""

FILE_LOAD_COUNTS = CHAIN + """
, loaded AS (SELECT archive, file_path, count(*) AS n FROM raw GROUP BY archive, file_path)
SELECT d.archive, d.file_path,
       d.file_date BETWEEN DATE '2019-01-01' AND DATE '2023-09-30' AS in_window,
       (d.file_date BETWEEN DATE '2019-01-01' AND DATE '2023-09-30') AND r.archive IS NOT NULL AS rejected,
       CAST(coalesce(l.n, 0) AS BIGINT) AS rows_loaded
FROM dated d
LEFT JOIN rejects r ON d.archive = r.archive AND d.file_path = r.file_path
LEFT JOIN loaded l ON d.archive = l.archive AND d.file_path = l.file_path
WHERE d.file_date IS NOT NULL
"""

FILE_DATE_MISMATCH = CHAIN + """
SELECT archive, file_path, file_date,
       CAST(count(*) FILTER (WHERE date_field IS NULL OR date_field <> strftime(file_date, '%Y-%m-%d')) AS BIGINT) AS mismatched_lines
FROM accepted GROUP BY archive, file_path, file_date
HAVING count(*) FILTER (WHERE date_field IS NULL OR date_field <> strftime(file_date, '%Y-%m-%d')) > 0
"""

COLUMN_PROJECTION = CHAIN + "SELECT date, serial_number, model, failure FROM raw"

DROP_INCOMPLETE_ROWS = CHAIN + "SELECT date, serial_number, model, failure FROM complete"

FAILURE_DOMAIN_FILTER = CHAIN + "SELECT date, serial_number, model, failure FROM valid"

DEDUPLICATE = CHAIN + "SELECT date, serial_number, model, failure FROM deduped"

EXTRACT_YEAR = CHAIN + "SELECT date, model, failure, year FROM branded"

DATE_EXTENT = CHAIN + "SELECT min_date, max_date FROM extent"

MONTH_INTERVALS = CHAIN + "SELECT start_date, end_date FROM intervals"

DATE_RANGE_SCAN = CHAIN + """
SELECT r.date, r.serial_number, r.model, r.failure
FROM raw r JOIN intervals i ON r.date >= i.start_date AND r.date < i.end_date
"""

DAILY_SUMMARY = CHAIN + """
SELECT date, count(*) AS drive_count, CAST(sum(failure) AS BIGINT) AS drive_failures
FROM cleaned GROUP BY date
"""

YEARLY_BRAND_SUMMARY = CHAIN + "SELECT year, brand, drive_failures FROM yearly"

YEARLY_BRAND_MODELS = CHAIN + """
SELECT year, brand, CAST(sum(failure) AS BIGINT) AS drive_failures,
       (SELECT string_agg(m, ', ' ORDER BY m) FROM (SELECT DISTINCT unnest(list(model)) AS m)) AS models
FROM branded GROUP BY year, brand
"""

YEARLY_BRAND_PIVOT = CHAIN + """
SELECT brand,
       max(CASE WHEN year = 2019 THEN drive_failures END) AS y2019,
       max(CASE WHEN year = 2020 THEN drive_failures END) AS y2020,
       max(CASE WHEN year = 2021 THEN drive_failures END) AS y2021,
       max(CASE WHEN year = 2022 THEN drive_failures END) AS y2022,
       max(CASE WHEN year = 2023 THEN drive_failures END) AS y2023,
       CAST(sum(drive_failures) AS BIGINT) AS total
FROM yearly GROUP BY brand
"""

DAILY_BRAND_SUMMARY = CHAIN + """
SELECT date, brand, count(*) AS drive_count, CAST(sum(failure) AS BIGINT) AS drive_failures
FROM branded GROUP BY date, brand
"""

REPORT_PREVIEW = CHAIN + "SELECT year, brand, drive_failures FROM yearly ORDER BY year, brand LIMIT 10"

FAILURE_HISTOGRAM = CHAIN + "SELECT failure, count(*) AS row_count FROM cleaned GROUP BY failure"

MONTHLY_FAILURE_HISTOGRAM = CHAIN + """
SELECT i.start_date, c.failure, count(*) AS row_count
FROM cleaned c JOIN intervals i ON c.date >= i.start_date AND c.date < i.end_date
GROUP BY i.start_date, c.failure
"""

INTERVAL_CLEAN_COUNTS = CHAIN + """
SELECT i.start_date, i.end_date,
       (SELECT count(*) FROM raw r WHERE r.date >= i.start_date AND r.date < i.end_date) AS raw_rows,
       (SELECT count(*) FROM cleaned c WHERE c.date >= i.start_date AND c.date < i.end_date) AS cleaned_rows
FROM intervals i
"""

STAGE_ROW_COUNTS = CHAIN + """
SELECT 'raw' AS stage, count(*) AS row_count FROM raw
UNION ALL SELECT 'complete', count(*) FROM complete
UNION ALL SELECT 'valid', count(*) FROM valid
UNION ALL SELECT 'deduplicated', count(*) FROM deduped
UNION ALL SELECT 'cleaned', count(*) FROM cleaned
UNION ALL SELECT 'report_input', count(*) FROM cleaned
"""

CONFLICTING_FLAG_DRIVE_DAYS = CHAIN + """
SELECT date, serial_number FROM deduped GROUP BY date, serial_number
HAVING bool_or(failure = 0) AND bool_or(failure = 1)
"""

MULTI_MODEL_DRIVE_DAYS = CHAIN + """
SELECT date, serial_number, list_sort(list(DISTINCT model)) AS models
FROM deduped GROUP BY date, serial_number HAVING count(DISTINCT model) >= 2
"""

DEDUP_LOSSES_PER_DATE = CHAIN + """
, rows_in AS (SELECT date, count(*) AS n FROM valid GROUP BY date)
, rows_out AS (SELECT date, count(*) AS n FROM deduped GROUP BY date)
SELECT i.date, i.n AS rows_in, o.n AS rows_out, i.n - o.n AS removed
FROM rows_in i JOIN rows_out o ON i.date = o.date
"""

CHOOSE_REPORTS = """
WITH flags AS (
  SELECT run_id,
         coalesce(list_contains(analysis_types, 'daily'), false) AS has_daily,
         coalesce(list_contains(analysis_types, 'yearly'), false) AS has_yearly
  FROM run_requests
)
SELECT run_id, 'daily' AS report FROM flags WHERE has_daily OR NOT has_yearly
UNION ALL
SELECT run_id, 'yearly' FROM flags WHERE has_yearly
"""

# Stored tables: what each job's table holds once the job has run.

INGEST_SNAPSHOTS = CHAIN + "SELECT archive, file_path, date, serial_number, model, failure FROM raw"

RAW_TABLE_APPEND = CHAIN + """
SELECT archive, file_path, date, serial_number, model, failure,
       CAST(date_trunc('month', date) AS DATE) AS month
FROM raw
"""

CLEAN_SNAPSHOTS = CHAIN + "SELECT date, model, failure FROM cleaned"

CLEANED_TABLE_WRITE = CHAIN + """
SELECT date, model, failure, CAST(date_trunc('month', date) AS DATE) AS month FROM cleaned
"""

RUN_DRIVE_ANALYSIS = CHAIN + """
SELECT 'daily' AS report, date, CAST(NULL AS INTEGER) AS year, CAST(NULL AS VARCHAR) AS brand,
       count(*) AS drive_count, CAST(sum(failure) AS BIGINT) AS drive_failures
FROM cleaned GROUP BY date
UNION ALL
SELECT 'yearly', CAST(NULL AS DATE), year, brand, CAST(NULL AS BIGINT), drive_failures FROM yearly
"""

SITE_DAILY_SUMMARY = CHAIN + r"""
, sited AS (
  SELECT DISTINCT string_split(regexp_replace(archive, '\.zip$', ''), '_')[4] AS site,
         date, serial_number, model, failure
  FROM raw WHERE serial_number IS NOT NULL AND model IS NOT NULL AND failure IN (0, 1)
)
SELECT date, site, count(*) AS drive_count, CAST(sum(failure) AS BIGINT) AS drive_failures,
       sum(failure) / count(*) AS failure_share
FROM sited GROUP BY date, site
"""

ANNUAL_FAILURE_RATES = CHAIN + """
, firsts AS (
  SELECT serial_number, min(date) AS date FROM deduped WHERE failure = 1 GROUP BY serial_number
), failed AS (
  SELECT year(d.date) AS year, d.model, count(DISTINCT d.serial_number) AS failures
  FROM deduped d JOIN firsts f ON d.serial_number = f.serial_number AND d.date = f.date
  WHERE d.failure = 1 GROUP BY ALL
), days AS (
  SELECT year(date) AS year, model, count(DISTINCT (date, serial_number)) AS drive_days
  FROM deduped GROUP BY ALL
)
SELECT CAST(d.year AS INTEGER) AS year, d.model, b.brand, d.drive_days,
       coalesce(f.failures, 0) AS failures,
       CAST(36500 AS DOUBLE) * coalesce(f.failures, 0) / d.drive_days AS failure_rate
FROM days d LEFT JOIN failed f ON d.year = f.year AND d.model = f.model
JOIN (SELECT DISTINCT model, brand FROM branded) b ON d.model = b.model
"""

DAILY_UPDATES_LOG = CHAIN + """
, arrived AS (
  SELECT r.*, CAST(date_trunc('quarter', s.arrived_at) AS DATE) AS batch_start
  FROM raw r JOIN snapshot_files s ON r.archive = s.archive AND r.file_path = s.file_path
  WHERE r.serial_number IS NOT NULL AND r.model IS NOT NULL AND r.failure IN (0, 1)
), batches AS (SELECT DISTINCT batch_start FROM arrived
), totals AS (
  SELECT b.batch_start, a.date, count(DISTINCT (a.serial_number, a.model, a.failure)) AS drive_count,
         count(DISTINCT CASE WHEN a.failure = 1 THEN (a.serial_number, a.model) END) AS drive_failures
  FROM batches b JOIN arrived a ON a.batch_start <= b.batch_start GROUP BY ALL
)
SELECT batch_start, date, drive_count, drive_failures FROM totals
QUALIFY drive_count IS DISTINCT FROM lag(drive_count) OVER (PARTITION BY date ORDER BY batch_start)
"""

SITE_REPORT_GAPS = CHAIN + r"""
, sited AS (
  SELECT DISTINCT string_split(regexp_replace(archive, '\.zip$', ''), '_')[4] AS site, date FROM raw
  WHERE date IS NOT NULL AND serial_number IS NOT NULL AND model IS NOT NULL AND failure IN (0, 1)
), following AS (
  SELECT site, date, lead(date) OVER (PARTITION BY site ORDER BY date) AS next_date FROM sited
), lost AS (
  SELECT string_split(regexp_replace(archive, '\.zip$', ''), '_')[4] AS site, w.file_date
  FROM rejects JOIN windowed w USING (archive, file_path)
)
SELECT site, date + 1 AS gap_start, next_date - 1 AS gap_end, CAST(next_date - date - 1 AS INTEGER) AS gap_days,
       (SELECT count(*) FROM lost l
        WHERE l.site IS NOT DISTINCT FROM f.site AND l.file_date > f.date AND l.file_date < f.next_date) AS rejected_files
FROM following f WHERE next_date - date > 1"""

BRAND_SURVIVAL = CHAIN + """
, texts AS (
  SELECT serial_number, model, count(DISTINCT date) AS n FROM deduped GROUP BY ALL
), usual AS (
  SELECT serial_number, model FROM texts
  QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY n DESC, model) = 1
), lives AS (
  SELECT serial_number, min(date) AS born, max(date) AS last_date,
         min(date) FILTER (WHERE failure = 1) AS failed_on
  FROM deduped GROUP BY serial_number
), aged AS (
  SELECT CASE WHEN starts_with(model, 'CT') THEN 'Crucial' WHEN starts_with(model, 'DELLBOSS') THEN 'Dell BOSS'
              WHEN starts_with(model, 'HGST') THEN 'HGST' WHEN starts_with(model, 'Seagate') THEN 'Seagate'
              WHEN starts_with(model, 'ST') THEN 'Seagate' WHEN starts_with(model, 'TOSHIBA') THEN 'Toshiba'
              WHEN starts_with(model, 'WDC') THEN 'Western Digital' ELSE 'Others' END AS brand,
         coalesce(failed_on, last_date) - born AS days, failed_on IS NOT NULL AS failed
  FROM lives JOIN usual USING (serial_number)
), steps AS (
  SELECT f.brand, f.days, count(*) FILTER (WHERE f.failed) AS failures,
         (SELECT count(*) FROM aged a WHERE a.brand = f.brand AND a.days >= f.days) AS at_risk
  FROM aged f GROUP BY f.brand, f.days HAVING failures > 0
)
SELECT brand, CAST(days AS INTEGER) AS days, at_risk, failures,
       product(1 - failures / at_risk) OVER (PARTITION BY brand ORDER BY days) AS survival
FROM steps"""

#: The valid lines of loaded files with the names of their SMART fields.
_VALID_LINES = CHAIN + """
, named AS (
  SELECT archive, file_path, min(header) AS header FROM snapshot_files GROUP BY ALL
), valid_lines AS (
  SELECT w.file_date AS date, d.serial_number, TRY_CAST(trim(d.failure) AS INTEGER) AS failure, d.smart_fields,
         string_split(n.header, ',')[6:] AS names
  FROM drive_days d JOIN windowed w USING (archive, file_path) JOIN named n USING (archive, file_path)
  WHERE NOT EXISTS (SELECT 1 FROM rejects b WHERE b.archive = d.archive AND b.file_path = d.file_path)
    AND d.serial_number <> '' AND d.model <> '' AND d.failure <> '' AND TRY_CAST(trim(d.failure) AS INTEGER) IN (0, 1)
), failures AS (
  SELECT serial_number, min(date) AS failed_on FROM valid_lines WHERE failure = 1 GROUP BY serial_number
)"""

SMART_FAILURE_SIGNS = _VALID_LINES + """
, cells AS (
  SELECT date, serial_number, unnest(names) AS attribute, unnest(smart_fields) AS value FROM valid_lines
), readings AS (
  SELECT date, serial_number, attribute, max(TRY_CAST(value AS BIGINT)) AS value FROM cells
  WHERE attribute <> '' AND regexp_full_match(value, '[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
  GROUP BY ALL
), judged AS (
  SELECT attribute, value, coalesce(date >= failed_on - 29, false) AS soon
  FROM readings LEFT JOIN failures USING (serial_number) WHERE failed_on IS NULL OR date <= failed_on
), counted AS (
  SELECT attribute, count(*) FILTER (WHERE soon) AS soon_days, count(*) FILTER (WHERE soon AND value > 0) AS soon_nonzero,
         count(*) FILTER (WHERE NOT soon) AS other_days, count(*) FILTER (WHERE NOT soon AND value > 0) AS other_nonzero
  FROM judged GROUP BY attribute
)
SELECT *, (soon_nonzero / nullif(soon_days, 0)) / nullif(other_nonzero / nullif(other_days, 0), 0) AS lift FROM counted"""

#: Everything but the risk.
FAILURE_FORECAST_ROWS = _VALID_LINES + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, serial_number, min(date) AS as_of,
       coalesce(any_value(failed_on) <= min(date) + 30, false) AS fails_soon
FROM valid_lines LEFT JOIN failures USING (serial_number)
WHERE (failed_on IS NULL OR date < failed_on) AND date BETWEEN DATE '2022-01-01' AND DATE '2023-08-31'
GROUP BY ALL"""

SMART_HISTORY = _VALID_LINES + """
, cells AS (
  SELECT date, serial_number, unnest(names) AS attribute, unnest(smart_fields) AS value FROM valid_lines
), readings AS (
  SELECT date, serial_number, attribute, max(TRY_CAST(value AS BIGINT)) AS value FROM cells
  WHERE attribute <> '' AND regexp_full_match(value, '[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
  GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY serial_number, attribute ORDER BY date)
            - row_number() OVER (PARTITION BY serial_number, attribute, value ORDER BY date) AS island
  FROM readings
)
SELECT serial_number, attribute, min(date) AS first_date, max(date) AS last_date, value, count(*) AS readings
FROM placed GROUP BY serial_number, attribute, value, island"""

FLEET_TURNOVER = CHAIN + r"""
, sited AS (
  SELECT coalesce(string_split(regexp_replace(archive, '\.zip$', ''), '_')[4], '-none-') AS site, date, serial_number, failure
  FROM raw WHERE serial_number IS NOT NULL AND model IS NOT NULL AND failure IN (0, 1)
), sites AS (
  SELECT site, min(date) AS opened, max(date) AS closed FROM sited GROUP BY site
), drives AS (
  SELECT site, serial_number, min(date) AS came, min(date) FILTER (WHERE failure = 1) AS failed_on, max(date) AS last_date
  FROM sited GROUP BY ALL
), lives AS (
  SELECT site, date_trunc('month', came) AS came, date_trunc('month', failed_on) AS failed_on,
         CASE WHEN failed_on IS NULL AND last_date < closed THEN date_trunc('month', last_date) END AS withdrawn_on
  FROM drives JOIN sites USING (site)
), calendar AS (
  SELECT site, CAST(unnest(generate_series(date_trunc('month', opened), date_trunc('month', closed), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sites
)
SELECT nullif(c.site, '-none-') AS site, month,
       count(*) FILTER (WHERE came < month AND coalesce(failed_on, withdrawn_on, DATE '9999-01-01') >= month) AS at_start,
       count(*) FILTER (WHERE came = month) AS joined, count(*) FILTER (WHERE failed_on = month) AS failed,
       count(*) FILTER (WHERE withdrawn_on = month) AS withdrawn,
       count(*) FILTER (WHERE came <= month AND coalesce(failed_on, withdrawn_on, DATE '9999-01-01') > month) AS at_end
FROM calendar c JOIN lives l ON l.site = c.site GROUP BY c.site, month"""

#: Everything but the forecast.
SPARE_DRIVE_ROWS = CHAIN + """
, quarters AS (
  SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2023-07-01', INTERVAL 3 MONTH)) AS DATE) AS quarter
), failures AS (
  SELECT serial_number, min(date) AS failed_on FROM deduped WHERE failure = 1 GROUP BY serial_number
), at_risk AS (
  SELECT DISTINCT quarter, serial_number, failed_on
  FROM quarters JOIN deduped ON date >= quarter - INTERVAL 3 MONTH AND date < quarter
  LEFT JOIN failures USING (serial_number) WHERE failed_on IS NULL OR failed_on >= quarter
), texts AS (
  SELECT quarter, serial_number, failed_on, model, count(DISTINCT date) AS n
  FROM at_risk JOIN deduped USING (serial_number) WHERE date < quarter GROUP BY ALL
), usual AS (
  SELECT * FROM texts QUALIFY row_number() OVER (PARTITION BY quarter, serial_number ORDER BY n DESC, model) = 1
)
SELECT quarter, model, count(*) AS drives,
       count(*) FILTER (WHERE failed_on < quarter + INTERVAL 3 MONTH) AS failures
FROM usual GROUP BY quarter, model"""

ARCHIVE_COPY_DIFFERENCES = r"""
WITH files AS (
  SELECT DISTINCT archive, file_path, regexp_replace(regexp_replace(archive, '^backup/', ''), '_fix\.zip$', '.zip') AS original,
         CASE WHEN contains(file_path, '/') THEN file_path[strpos(file_path, '/') + 1:] ELSE file_path END AS below
  FROM snapshot_files
  WHERE suffix(file_path, '.csv') AND NOT list_contains(string_split(file_path, '/'), '__MACOSX')
), pairs AS (
  SELECT c.archive, c.file_path, o.archive AS original_archive, o.file_path AS original_path
  FROM files c JOIN files o ON o.archive = c.original AND o.below = c.below WHERE c.archive <> c.original
), copied AS (
  SELECT p.archive, p.file_path, serial_number, model, failure
  FROM (SELECT DISTINCT archive, file_path FROM pairs) p JOIN drive_days USING (archive, file_path)
), originals AS (
  SELECT p.archive, p.file_path, serial_number, model, failure
  FROM pairs p JOIN drive_days d ON d.archive = original_archive AND d.file_path = original_path
)
SELECT *, 'copy' AS found_in FROM (FROM copied EXCEPT FROM originals)
UNION ALL
SELECT *, 'original' FROM (FROM originals EXCEPT FROM copied)"""

SQL_BY_QUERY = {
    "smart_history": SMART_HISTORY,
    "fleet_turnover": FLEET_TURNOVER,
    "archive_copy_differences": ARCHIVE_COPY_DIFFERENCES,
    "site_report_gaps": SITE_REPORT_GAPS,
    "brand_survival": BRAND_SURVIVAL,
    "smart_failure_signs": SMART_FAILURE_SIGNS,
    "site_daily_summary": SITE_DAILY_SUMMARY,
    "annual_failure_rates": ANNUAL_FAILURE_RATES,
    "daily_updates_log": DAILY_UPDATES_LOG,
    "file_discovery": FILE_DISCOVERY,
    "archive_junk_filter": ARCHIVE_JUNK_FILTER,
    "date_from_file_name": DATE_FROM_FILE_NAME,
    "ingest_date_window": INGEST_DATE_WINDOW,
    "bad_file_names": BAD_FILE_NAMES,
    "file_order": FILE_ORDER,
    "late_files": LATE_FILES,
    "failure_cast": FAILURE_CAST,
    "empty_to_null": EMPTY_TO_NULL,
    "date_format_filter": DATE_FORMAT_FILTER,
    "classify_brand": CLASSIFY_BRAND,
    "rejected_files": REJECTED_FILES,
    "reject_bad_files": REJECT_BAD_FILES,
    "file_load_counts": FILE_LOAD_COUNTS,
    "file_date_mismatch": FILE_DATE_MISMATCH,
    "column_projection": COLUMN_PROJECTION,
    "drop_incomplete_rows": DROP_INCOMPLETE_ROWS,
    "failure_domain_filter": FAILURE_DOMAIN_FILTER,
    "deduplicate": DEDUPLICATE,
    "extract_year": EXTRACT_YEAR,
    "date_extent": DATE_EXTENT,
    "month_intervals": MONTH_INTERVALS,
    "date_range_scan": DATE_RANGE_SCAN,
    "daily_summary": DAILY_SUMMARY,
    "yearly_brand_summary": YEARLY_BRAND_SUMMARY,
    "yearly_brand_models": YEARLY_BRAND_MODELS,
    "yearly_brand_pivot": YEARLY_BRAND_PIVOT,
    "daily_brand_summary": DAILY_BRAND_SUMMARY,
    "report_preview": REPORT_PREVIEW,
    "failure_histogram": FAILURE_HISTOGRAM,
    "monthly_failure_histogram": MONTHLY_FAILURE_HISTOGRAM,
    "interval_clean_counts": INTERVAL_CLEAN_COUNTS,
    "stage_row_counts": STAGE_ROW_COUNTS,
    "conflicting_flag_drive_days": CONFLICTING_FLAG_DRIVE_DAYS,
    "multi_model_drive_days": MULTI_MODEL_DRIVE_DAYS,
    "dedup_losses_per_date": DEDUP_LOSSES_PER_DATE,
    "choose_reports": CHOOSE_REPORTS,
    "ingest_snapshots": INGEST_SNAPSHOTS,
    "raw_table_append": RAW_TABLE_APPEND,
    "clean_snapshots": CLEAN_SNAPSHOTS,
    "cleaned_table_write": CLEANED_TABLE_WRITE,
    "cleaned_table_scan": CLEAN_SNAPSHOTS,
    "full_refresh": CLEAN_SNAPSHOTS,
    "csv_report_sink": YEARLY_BRAND_SUMMARY,
    "run_drive_analysis": RUN_DRIVE_ANALYSIS,
}
