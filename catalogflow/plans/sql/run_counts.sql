-- Rows in, kept, dropped and late per institution, run and subject.
WITH r AS (
  SELECT source, run_id, subject_text, scraped_at, ingested_at,
         coalesce(regexp_replace(code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS c,
         coalesce(regexp_replace(name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS n
  FROM course_records
)
SELECT source, run_id, subject_text,
       count(*) AS rows_in,
       count(*) FILTER (WHERE c <> '' AND n <> '') AS kept,
       count(*) FILTER (WHERE NOT (c <> '' AND n <> '')) AS dropped,
       count(*) FILTER (WHERE ingested_at > scraped_at + INTERVAL 1 DAY) AS late,
       count(DISTINCT c) FILTER (WHERE c <> '' AND n <> '') AS distinct_codes
FROM r GROUP BY ALL
