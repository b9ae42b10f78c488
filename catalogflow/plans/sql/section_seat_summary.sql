-- Sections, seats, enrolment and full sections per institution, run and subject.
WITH d AS (SELECT DISTINCT * FROM course_records),
k AS (
  SELECT source, run_id, subject_text, sections FROM d
  WHERE coalesce(regexp_replace(code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') <> '' AND coalesce(regexp_replace(name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') <> '' AND sections IS NOT NULL
), s AS (
  SELECT source, run_id, subject_text, coalesce(regexp_replace(u.s.seats, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS seats
  FROM k, unnest(k.sections) AS u(s)
), p AS (
  SELECT source, run_id, subject_text,
         TRY_CAST(nullif(regexp_extract(seats, '^\s*(\d+)\s*/\s*(\d+)\s*$', 2), '') AS INTEGER) AS cap,
         TRY_CAST(nullif(regexp_extract(seats, '^\s*(\d+)\s*/\s*(\d+)\s*$', 1), '') AS INTEGER) AS avail
  FROM s
)
SELECT source, run_id, subject_text, count(*) AS sections,
       count(cap) AS with_seats,
       CAST(sum(cap) AS BIGINT) AS capacity,
       CAST(sum(cap - avail) AS BIGINT) AS enrolled,
       count(*) FILTER (WHERE cap IS NOT NULL AND cap - avail = cap) AS "full"
FROM p GROUP BY ALL
