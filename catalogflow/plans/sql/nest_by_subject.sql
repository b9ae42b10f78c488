-- Kept course codes per run and subject in listing order.
WITH c AS (
  SELECT source, run_id, subject_text, ordinal, ingested_at,
         coalesce(regexp_replace(code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS code, coalesce(regexp_replace(name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS name
  FROM course_records
)
SELECT source, run_id, subject_text,
       coalesce(list(code ORDER BY ordinal, ingested_at) FILTER (WHERE code <> '' AND name <> ''), []::VARCHAR[]) AS courses,
       CAST(count(*) FILTER (WHERE code <> '' AND name <> '') AS INTEGER) AS n_courses
FROM c GROUP BY ALL
