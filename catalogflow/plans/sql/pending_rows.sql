-- Requisite rows whose stripped code is not a processed key of the same source.
WITH done AS (
  SELECT DISTINCT source, regexp_replace(course_code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS k
  FROM processing_ledger WHERE ledger = 'processed'
)
SELECT r.row_no, r.source, r.course_code
FROM requisite_rows r
WHERE NOT EXISTS (
  SELECT 1 FROM done d
  WHERE d.k <> '' AND d.source = r.source
    AND d.k = regexp_replace(r.course_code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
)
