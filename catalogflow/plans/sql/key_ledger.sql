-- Processed and failed keys per institution, stripped, blanks dropped.
WITH k AS (
  SELECT source, ledger, regexp_replace(course_code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS course_code, logged_at
  FROM processing_ledger
)
SELECT source, ledger, course_code, min(logged_at) AS first_logged_at, count(*) AS entries
FROM k WHERE course_code <> '' GROUP BY ALL
