-- Listed subjects whose courses are missing from their institution's latest run.
WITH listed AS (
  SELECT DISTINCT source, regexp_replace(text, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS subject_text FROM subject_links WHERE regexp_replace(text, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
), k AS (
  SELECT source, run_id, subject_text FROM course_records
  WHERE coalesce(regexp_replace(code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') <> '' AND coalesce(regexp_replace(name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') <> ''
), runs AS (
  SELECT source, run_id, row_number() OVER (PARTITION BY source ORDER BY run_id) - 1 AS rk
  FROM (SELECT DISTINCT source, run_id FROM k)
), latest AS (SELECT source, max(run_id) AS latest_run, max(rk) AS latest_rank FROM runs GROUP BY source),
last AS (SELECT source, subject_text, max(run_id) AS last_run_with_courses FROM k GROUP BY ALL)
SELECT l.source, l.subject_text, s.last_run_with_courses, t.latest_run,
       t.latest_rank - coalesce(r.rk, -1) AS runs_without_courses
FROM listed l JOIN latest t USING (source)
LEFT JOIN last s USING (source, subject_text)
LEFT JOIN runs r ON r.source = l.source AND r.run_id = s.last_run_with_courses
WHERE s.last_run_with_courses IS NULL OR s.last_run_with_courses < t.latest_run
